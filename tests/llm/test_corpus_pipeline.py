"""The stages of the corpus pipeline on small tables (all texts are made up for the tests)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reptier.llm.fingerprints import with_next
from reptier.llm.passage_dedup import repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeioulmnrst", k=chance.randint(2, 8))) for _ in range(words))


@pytest.fixture()
def corpus(spark, tmp_path):
    passage = prose(50, 60)
    texts = [(1, prose(1, 80)), (1, prose(1, 80)), (2, prose(1, 80)), (None, prose(1, 80)), (None, prose(2, 80)), (None, prose(2, 80)),
             (3, prose(3, 30) + "\na line that two of them hold"), (4, prose(4, 30) + "\nA line that two of them hold "),
             (None, prose(5, 30) + "\na line that two of them hold"), (5, prose(6, 40) + " " + passage), (None, prose(7, 40) + " " + passage),
             (6, None), (7, "")]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)


def rows(df) -> list:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_each_stage_decides_by_document(spark, corpus):
    docs, root = corpus
    lines = corpus_pipeline.keep_new_lines(spark, docs, root)
    assert lines.columns == docs.columns and lines.count() == docs.count()
    assert {r.doc_id for r in lines.collect() if r.text and "a line that" in r.text.lower()} == {3}
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, root)
    kept = rows(single)
    assert single.columns == docs.columns
    assert [i for i, t in kept if t == prose(1, 80)] == [1] and [i for i, t in kept if t == prose(2, 80)] == [None]
    assert len(kept) == docs.count() - 4
    clean = corpus_pipeline.keep_clean_of_benchmarks(spark, docs, root)
    assert rows(clean) == rows(docs.where(F.col("text").isNull() | ~F.col("text").endswith(prose(50, 60))))
    tokens = corpus_pipeline.to_tokens(spark, docs, root).collect()
    assert len(tokens) == docs.count() and sum(r.n_bytes for r in tokens) == sum(len(t or "") for _, t in rows(docs))


def test_bad_texts_go_with_or_without_an_id(spark, corpus, monkeypatch):
    docs, root = corpus
    score = lambda given, trusted: given.select("doc_id", (~F.coalesce("text", F.lit("")).contains("line that")).alias("accepted"))
    monkeypatch.setattr(corpus_pipeline, "score_quality", score)
    monkeypatch.setattr(corpus_pipeline, "trusted_documents", lambda spark, root: None)
    assert rows(corpus_pipeline.keep_good_texts(spark, docs, root)) == [r for r in rows(docs) if "line that" not in (r[1] or "")]


def test_next_document_of_any_id(spark):
    """Ids that a double cannot tell apart, far more of them than one run holds."""
    ids = [(1 << 60) + 3 * i for i in range(12_000)] + [-(1 << 62), -5, 0, 7, 9]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5)
    ordered = sorted(ids, reverse=True)
    following = dict(zip(ordered, ordered[1:] + ordered[:1]))
    assert {r.doc_id: int(r.next_text) for r in with_next(docs, ["text"]).collect()} == following


def test_passages_without_blanks(spark):
    chance = np.random.default_rng(4)
    signs = lambda n: "".join(map(chr, chance.integers(0x4E00, 0x9FFF, n)))
    shared = signs(400)
    docs = spark.createDataFrame([(1, signs(333) + shared + signs(50)), (2, signs(90) + shared + signs(700)), (3, signs(900))],
                                 "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)]
    assert 90 <= found[0].begin < 150 and 430 < found[0].until <= 490
