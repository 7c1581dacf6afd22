"""Text operators against brute force on small tables. All texts are made up for the tests: they
hold nulls, blanks, repeated and reordered rows, and columns named like those the operators use."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from reptier.llm import (bpe_words, decontamination, fingerprints, license_scan, line_dedup,
                         passage_dedup, preferences, quality_model, shingle_join, token_files)
from reptier.llm.common import new_folder
from reptier.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, word string, line int, digest long"


def prose(seed: int, count: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("aeioulmnrst", k=chance.randint(1, 8))) for _ in range(count)]


def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 400)
    edited = base[:200] + ["changed"] + base[201:]
    return [
        (7, " ".join(base)), (3, " ".join(edited)), (11, " ".join(base)), (20, None), (21, ""), (22, " \n\t "),
        (23, "one"), (24, "ONE"), (25, "a  b   c\n \n d e \x1c f's 12² 一 <|endoftext|>"),
        (26, "a line that repeats\nown words\nA LINE that repeats  "), (27, "\ta line that repeats\nother"),
        (28, " ".join(prose(2, 100) + base[100:180] + prose(3, 100))), (None, " ".join(base)), (None, None),
        (30, "All rights reserved. Cc-by; general public license"), (31, "x" * 50_000), (32, "again " * 300),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", 0, 1) for i, t in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def known() -> dict[int, str]:
    return {i: t or "" for i, t in texts() if i is not None}


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = bpe_words.vocabulary_ranks()
    for result in (fingerprints.compare_fingerprints(empty), decontamination.contamination(empty, items),
                   bpe_words.decode_documents(bpe_words.encode_documents(empty, ranks), ranks),
                   shingle_join.similar_documents(empty), line_dedup.drop_repeated_lines(empty),
                   license_scan.scan_licenses(empty), passage_dedup.repeated_passages(empty),
                   quality_model.score_quality(empty, empty)):
        assert result.count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{tmp_path}/tokens", vocabulary)
    tokens = token_files.read_token_files(spark, f"{tmp_path}/tokens")
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    expected = {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in known().items()}
    assert {i: r["ids"] for i, r in by_id(tokens).items()} == expected
    assert by_id(token_files.read_token_files(spark, f"{tmp_path}/tokens", [23])).keys() == {23}
    places = by_id(token_files.token_positions(tokens))
    ids = sorted(expected)
    assert [places[b]["start"] - places[a]["start"] for a, b in zip(ids, ids[1:])] == [len(expected[i]) for i in ids[:-1]]


def test_bpe_by_distinct_words(docs):
    import tiktoken
    ranks = bpe_words.vocabulary_ranks()
    encoding = tiktoken.Encoding("t", pat_str=bpe_words.SPLIT, mergeable_ranks=bpe_words.load_ranks(ranks), special_tokens={})
    rows = by_id(bpe_words.decode_documents(bpe_words.encode_documents(docs, ranks, groups=4), ranks))
    for i, text in known().items():
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(rows[i]["bytes"]) == text.encode()


def test_fingerprints(docs):
    rows = by_id(fingerprints.compare_fingerprints(docs.where("doc_id IS NOT NULL")))
    order = sorted(known(), reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, third = known()[i], len(known()[i]) // 3
        edited = text[:len(text) - third] + known()[after][:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[7]["fingerprint"] == rows[11]["fingerprint"] != rows[28]["fingerprint"]
    assert rows[28]["near_edited"] > 0.3 > rows[28]["near_next"]
    assert rows[11]["near_next"] == 1 and rows[7]["near_next"] > 0.9


def test_syncmers_of_a_passage_do_not_depend_on_its_surroundings(docs):
    found = {i: {r["hash"] for r in fingerprints.anchors(docs.where(f"doc_id = {i}")).collect()} for i in (7, 28)}
    assert len(found[7] & found[28]) > 30


def test_decontamination(spark, docs):
    base = known()[7].split()
    items = [(1, " ".join(base[100:140])), (10, "one"), (2, " ".join(prose(9, 40))), (3, None), (None, "one"), (4, "again again")]
    rows = by_id(decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert (rows[7]["n_hit"], rows[7]["item_ids"], rows[7]["contaminated"]) == (40, ["1"], True)
    assert (rows[24]["n_hit"], rows[24]["item_ids"], rows[24]["n_words"]) == (1, ["10"], 1)
    assert (rows[32]["n_hit"], rows[32]["contaminated"]) == (300, True)
    assert (rows[20]["n_words"], rows[20]["item_ids"], rows[20]["contaminated"]) == (0, [], False)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "blue so red and green"), (3, "red " + "x " * 20 + "green blue")], "doc_id long, text string")
    query = spark.createDataFrame([(5, "red green blue")], "query_id long, text string")
    found = lambda slop: {r["doc_id"] for r in decontamination.proximity_matches(docs, query, slop).collect()}
    assert (found(0), found(2)) == ({1}, {1, 2})


def test_proximity_with_terms_on_both_sides(spark):
    """The nearest occurrence of a term is not always the one that a match needs."""
    chance = random.Random(9)
    made = ["beta alpha x beta gamma"] + [" ".join(chance.choices(["alpha", "beta", "gamma", "x", "y"], [1, 3, 2, 3, 3], k=14)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    query = spark.createDataFrame([(5, "alpha beta gamma")], "query_id long, text string")
    places = [(r["doc_id"], r["begin"], r["until"]) for r in decontamination.proximity_matches(docs, query, 1).collect()]
    assert (0, 1, 5) in places
    holds = lambda words: {"alpha", "beta", "gamma"} <= set(words)
    assert {i for i, _, _ in places} == {i for i, t in enumerate(made) if any(holds(t.split()[k:k + 4]) for k in range(14))}
    assert all(holds(made[i].split()[a:b]) and b - a <= 4 for i, a, b in places)


def test_line_dedup(docs):
    rows = by_id(line_dedup.drop_repeated_lines(docs))
    assert (rows[26]["kept"], rows[26]["n_dropped"]) == (known()[26], 0)
    assert (rows[27]["kept"], rows[27]["n_lines"], rows[27]["n_dropped"]) == ("other", 2, 1)
    assert (rows[11]["kept"], rows[7]["n_dropped"], rows[20]["n_lines"]) == ("", 0, 1)
    assert rows[27]["row"]["word"] == "clash"


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 62, (5000, 2)).astype(np.uint64)
    keys[1, 0] = keys[0, 0]
    levels = line_dedup.build_perfect_hash(keys)
    assert sorted(line_dedup.perfect_hash(keys, levels)) == list(range(5000))


def test_license_scan(docs, spark):
    rows = by_id(license_scan.scan_licenses(docs))
    assert [(s["begin"], s["label"]) for s in rows[30]["spans"]] == [(0, "reserved"), (3, "cc-by"), (5, "gpl")]
    changed = "so Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    one = license_scan.scan_licenses(spark.createDataFrame([(1, changed)], "doc_id long, text string")).first()
    assert [(s["label"], s["exact"]) for s in one["spans"]] == [("mit", False)]


def test_shingle_join(docs):
    rows = by_id(shingle_join.similar_documents(docs))
    assert {i for i, r in rows.items() if r["component_id"] == 3} == {3, 7, 11}
    assert rows[24]["component_id"] == 23 and rows[24]["n_shingles"] == 1
    assert all(rows[i]["component_id"] == i and rows[i]["n_shingles"] == 0 for i in (20, 21, 22))


def test_shingle_join_finds_every_link_of_a_large_group(spark):
    chance = random.Random(4)
    base, made = prose(5, 60), []
    for i in range(120):
        words = list(base)
        for _ in range(chance.randint(0, 3)):
            words[chance.randrange(60)] = f"w{chance.randrange(10 ** 6)}"
        made.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(56)} for _, t in made]
    owner = list(range(120))
    for a in range(120):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((owner[a], owner[b]))
                owner = [low if x == high else x for x in owner]
    rows = by_id(shingle_join.similar_documents(spark.createDataFrame(made, "doc_id long, text string")))
    assert [rows[i]["component_id"] for i in range(120)] == owner


@pytest.mark.parametrize("tile", [2048, 16])
def test_shingle_join_counts_every_link(spark, monkeypatch, tile):
    """Near copies, exact copies and a pair of texts, with a group in one tile and in many."""
    monkeypatch.setattr(shingle_join, "TILE", tile)
    chance = random.Random(6)
    base, made = prose(7, 60), [" ".join(prose(8, 40)), " ".join(prose(8, 40) + ["more"]), "alone", ""]
    for _ in range(60):
        words = list(base)
        for _ in range(chance.randint(0, 3)):
            words[chance.randrange(60)] = f"w{chance.randrange(10 ** 6)}"
        made.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(max(len(t.split()) - 4, min(len(t), 1)))} for t in made]
    linked = lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = by_id(shingle_join.similar_documents(docs, with_links=True))
    assert [rows[i]["n_links"] for i in range(len(made))] == [
        sum(linked(a, b) for k, b in enumerate(sets) if k != i) for i, a in enumerate(sets)]


def test_shingle_join_links_through_texts_without_an_id(spark):
    """The first and the last text are alike only through the one between them, which has no id."""
    base = prose(10, 100)
    changed = lambda *at: " ".join("changed" if k in at else w for k, w in enumerate(base))
    made = [(1, changed(10, 20)), (None, changed()), (None, changed()), (2, changed(60, 80))]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    rows = shingle_join.similar_documents(docs, with_links=True).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["n_links"]) for r in rows) == [(0, 1, 3), (0, 1, 3), (1, 1, 2), (2, 1, 2)]


def test_tree_join_finds_what_the_bound_allows():
    chance = np.random.default_rng(3)
    points = chance.poisson(2, (300, shingle_join.GROUPS))
    points[150:] = np.maximum(points[:150] + chance.integers(-1, 2, points[:150].shape) * (chance.random(points[:150].shape) < 0.2), 0)
    sizes = points.sum(1)
    found = {tuple(x) for x in shingle_join.tree_join(points, sizes, np.arange(300)).tolist()}
    assert found == {(a, b) for a in range(300) for b in range(a + 1, 300)
                     if shingle_join.may_link(sizes[a], sizes[b], np.minimum(points[a], points[b]).sum())}
    assert len(found) >= 100


def test_fine_counts_never_hide_a_shared_shingle():
    chance = np.random.default_rng(5)
    for size, other, common in [(1, 1, 1), (3000, 2500, 2400), (5000, 5000, 0), (200, 70_000, 150)]:
        drawn = chance.integers(0, 1 << 63, size + other - common, dtype=np.uint64) * np.uint64(2)
        a, b = np.unique(drawn[:size]), np.unique(drawn[size - common:])
        most = shingle_join.most_shared(shingle_join.fine_counts(a), shingle_join.fine_counts(b))
        assert most >= shingle_join.shared(a.tobytes(), b.tobytes()) == common
        assert common or most < 0.5 * size


def test_components_of_a_long_chain(spark):
    ids = random.Random(2).sample(range(1000), 60)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(2000, 2001)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert {found[i] for i in ids} == {min(ids)} and found[2001] == 2000


def test_copied_passages(docs):
    found = passage_dedup.repeated_passages(docs)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert set(rows) == {7, 11, 28}
    assert rows[28]["first_doc_id"] == 3 and rows[28]["n_words"] > 55
    assert known()[28][rows[28]["begin"]:rows[28]["until"]] in known()[7]
    cut = by_id(passage_dedup.remove_passages(docs, found))
    assert cut[20]["text"] is None and cut[11]["text"].strip() == "" and len(cut[28]["text"].split()) < 230


def test_vocabulary_does_not_depend_on_how_texts_are_dealt(spark):
    """Words that stand once in each text count as often as those that one text repeats."""
    made = [(i, f"spread thin own{i} " + "often " * 8 * (i == 0) + "seldom " * 7 * (i == 1)) for i in range(12)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    one, many = (quality_model.frequent_words(docs.repartition(n)).tolist() for n in (1, 12))
    assert one == many and len(one) == 3


def test_word_pair_probabilities_add_up(spark):
    """After a context seen often, once or never, all codes together have a chance of 1."""
    counts = {(a, b): (a * 7 + b * 3) % 6 for a in range(5) for b in range(8)} | {(5, 3): 1}
    pairs = spark.createDataFrame([(a * quality_model.CODES + b, n) for (a, b), n in counts.items()], "pair long, n0 long")
    model = quality_model.smoothing(pairs, "n0")
    for context in range(7):
        seen = np.zeros(quality_model.CODES, np.int64)
        for (a, b), n in counts.items():
            seen[b] += n * (a == context)
        bits = model.bits(context * quality_model.CODES + np.arange(quality_model.CODES), seen)
        assert np.isfinite(bits).all() and abs(np.exp2(-bits).sum() - 1) < 1e-9


def test_pair_counts_join_does_not_change_costs(spark, sf001):
    """Texts cost the same by the join as by looking every pair up in a dictionary."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars < 3000")
    folder = new_folder(spark, "codes")
    quality_model.encode_texts(docs, quality_model.frequent_words(docs)).write.parquet(folder)
    texts = spark.read.parquet(folder)
    pairs = quality_model.count_pairs(texts, shards=5)
    known = {r["pair"]: (r["n0"], r["n1"]) for r in pairs.collect()}
    models = [quality_model.smoothing(pairs, "n0"), quality_model.smoothing(pairs, "n1")]
    costs = by_id(quality_model.text_costs(texts, pairs, shards=3))
    for row in texts.collect():
        found, _ = quality_model.word_pairs([bytes(row["codes"])])
        other = 1 - row["half"]
        bits = models[other].bits(found, np.array([known[int(p)][other] for p in found]))
        assert np.isclose(costs[row["doc_id"]]["bits"], bits.sum())


def test_word_pairs_are_counted_where_texts_are_encoded(spark, monkeypatch):
    """One Python step encodes and counts, so that no core needs two workers; the counts are the same."""
    docs = spark.createDataFrame([(i, f"some words that all hold and word{i % 3} again again", "en") for i in range(40)],
                                 "doc_id long, text string, lang string")
    counted, count_pairs = [], quality_model.count_pairs
    monkeypatch.setattr(quality_model, "count_pairs", lambda *given: counted.append(count_pairs(*given)) or counted[-1])
    quality_model.score_quality(docs, docs.select("doc_id"))
    assert counted[0]._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    encoded = quality_model.encode_texts(docs, quality_model.frequent_words(docs))
    assert sorted(counted[0].collect()) == sorted(count_pairs(encoded).collect())


def test_quality_on_held_out_texts(spark, sf001):
    """Documents labelled bad are rejected and good ones kept, when half of the good ones train."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    trusted = spark.createDataFrame([(i,) for i, q in labels.items() if q == 1 and i % 2], "doc_id long")
    rows = by_id(quality_model.score_quality(docs, trusted))
    right = [rows[i]["accepted"] == (q == 1) for i, q in labels.items() if q == 0 or not i % 2]
    assert np.mean(right) > 0.95


def test_preferences(spark):
    schema = "conv_id long, turn long, role string, text string, a string"
    chosen = [(1, 1, "assistant", "yes", ""), (1, 0, "user", "hi", ""), (2, 0, "user", None, ""), (None, 0, "user", "x", ""), (3, 0, "user", "alone", "")]
    rejected = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "no", ""), (1, 2, "user", "why", ""), (2, 0, "user", None, "")]
    rows = {r["conv_id"]: r for r in preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["shared_turns"], rows[1]["prompt"]) == (1, "<|im_start|>user\nhi<|im_end|>\n")
    assert [tuple(s) for s in rows[1]["chosen"]] == [("<|im_start|>assistant\n", False), ("yes<|im_end|>\n", True)]
    assert [s["trained"] for s in rows[1]["rejected"]] == [False, True, False, False]
    assert (rows[2]["shared_turns"], rows[2]["chosen"]) == (1, [])


def test_queries_name_no_column_twice(spark, sf001):
    names = re.compile(r"^[a-z0-9_]+$")
    for query in (fingerprints.fingerprinted_documents, license_scan.licensed_documents):
        columns = query(spark, sf001).columns
        assert len(set(columns)) == len(columns) and all(map(names.match, columns))


def test_bpe_digests(docs):
    """The digests are those of the library's ids and of the text itself."""
    ranks = bpe_words.vocabulary_ranks()
    encoding = tiktoken.Encoding("t", pat_str=bpe_words.SPLIT, mergeable_ranks=bpe_words.load_ranks(ranks), special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    got = bpe_words.digests(bpe_words.encode_documents(docs, ranks, groups=40), ranks).collect()
    expected = []
    for row in docs.collect():
        ids = encoding.encode_ordinary(row.text or "")
        expected.append((row.doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((row.text or "").encode())))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_points_of_texts_travel_packed():
    counts = np.random.default_rng(1).poisson(1.4, (100, shingle_join.GROUPS))
    counts[7, 3] = 70_000
    packed = shingle_join.pack_points(counts)
    assert (shingle_join.as_points(packed) == counts).all()
    assert packed.nbytes / len(packed) < 150
