"""Find licence notices by letting word pairs vote for the place where a template begins.

Every pair of neighbouring words in the corpus is joined to the positions it has in the
templates. Position in the text minus position in the template is the diagonal of a match; a
notice that is quoted word for word puts all its votes on one diagonal, and one with words added
or left out spreads them over neighbouring diagonals, which are merged before the span is judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reptier.llm.byte_words import ALPHANUMERIC, find_words, gram_hashes, text_slices, word_hashes
from reptier.llm.common import id_and_text, read_documents

#: Phrases that count wherever they stand word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of well-known notices, which may be quoted with small changes.
NOTICES = {
    "licensed under the apache license version": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "licensed under a creative commons attribution": "creative-commons",
    "licensed under cc by": "creative-commons",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
#: The share of a notice's word pairs that a span must hold.
COVERAGE = 0.75
#: Words added or left out between two parts of one notice.
DRIFT = 2


def word_pairs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, word number, hash) of all word pairs. Each text also has a row of hash 0, in
    which the word number is its count of words."""
    for at, data, offsets in text_slices(texts):
        words = find_words(data, offsets, ALPHANUMERIC)
        pairs, hashes = gram_hashes(words, word_hashes(words), 2)
        texts_here = np.arange(len(offsets) - 1)
        docs = words.doc[pairs]
        yield (np.concatenate([docs, texts_here]) + at, np.concatenate([pairs - words.first[docs], np.diff(words.first)]),
               np.concatenate([hashes | np.uint64(1), np.zeros(len(texts_here), np.uint64)]).view(np.int64))


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(pair, place, template, label, exact, pairs): where each word pair stands in the templates."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for template, label in templates.items():
            _, places, hashes = next(word_pairs(pa.array([template])))
            rows += [(int(h), int(p), template, label, exact, len(places) - 1) for p, h in zip(places, hashes) if h]
    return spark.createDataFrame(rows, "pair long, place int, template string, label string, exact boolean, pairs int")


def votes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Word pairs of all texts joined to the templates: one row per vote, and one per text with
    its number of words and no template."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, places, hashes in word_pairs(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(texts)), batch["doc_key"].take(pa.array(texts)),
                     pa.array(places.astype(np.int32)), pa.array(hashes)], ["doc_id", "doc_key", "word", "pair"])

    return (docs.mapInArrow(pairs, "doc_id long, doc_key long, word int, pair long")
            .join(F.broadcast(templates), "pair", "left")
            .where(F.col("template").isNotNull() | (F.col("pair") == 0)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """(doc_id, n_words, spans): every document with the notices found in it, an array of
    (begin, template, label, exact, coverage) in text order.

    Phrases of at least two words are found wherever they stand, each place once. Other notices
    need three quarters of their word pairs in order. A null or empty text has no words and no
    spans; rows equal in id and text are reported once.
    """
    docs = id_and_text(docs).withColumn("doc_key", F.xxhash64("doc_id", "text"))
    found = votes(docs, template_pairs(docs.sparkSession, phrases, notices))
    diagonals = (found.groupBy("doc_key", "doc_id", "template", "label", "exact", "pairs",
                               (F.col("word") - F.coalesce("place", F.lit(0))).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places")))
    order = Window.partitionBy("doc_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT)
    merged = (diagonals.where(F.col("template").isNotNull())
              .withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
              .groupBy("doc_key", "template", "label", "exact", "pairs", "span")
              .agg(F.min("diagonal").alias("begin"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
              .withColumn("coverage", F.size("places") / F.col("pairs"))
              .where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE)))
    spans = merged.groupBy("doc_key").agg(F.array_sort(F.collect_list(
        F.struct("begin", "template", "label", "exact", "coverage"))).alias("spans"))
    texts = diagonals.where(F.col("template").isNull()).select("doc_key", "doc_id", F.col("diagonal").cast("long").alias("n_words"))
    none = F.array().cast("array<struct<begin:int,template:string,label:string,exact:boolean,coverage:double>>")
    return texts.join(spans, "doc_key", "left").select("doc_id", "n_words", F.coalesce("spans", none).alias("spans"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of the known phrases, and the labels of all notices, for every document."""
    base = F.filter("spans", lambda s: s["exact"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    begins = F.transform(base, lambda s: s["begin"].cast("long"))
    return scan_licenses(read_documents(spark, root)).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(begins).alias("first_word"), F.array_max(begins).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"))
