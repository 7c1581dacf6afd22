"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir) and works on everything its predecessor kept; what it
returns is written as Parquet and read again for the next one. All stages but the last return
the columns of ``docs``. Rows without a doc_id are told apart by their texts. Rows that share a doc_id
are one document: they are judged together, and of those with the same text one stays. A null text
counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reptier.llm.bpe_words import decode_documents, encode_documents, vocabulary_ranks
from reptier.llm.common import broadcast_up_to, new_folder, read_documents, saved
from reptier.llm.decontamination import contamination
from reptier.llm.line_dedup import drop_repeated_lines
from reptier.llm.quality_model import score_quality, trusted_documents
from reptier.llm.shingle_join import similar_documents

#: Ids of removed documents are broadcast up to so many, and joined by a shuffle beyond.
BROADCAST_IDS = 1_000_000


def identity() -> Column:
    """What tells documents apart: the id, or a number made from the text, above the usual ids so that
    a copy with an id comes first."""
    return F.coalesce("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND((1 << 62) - 1) + (1 << 62))


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id in every row; ``given_id`` has the one that came with it."""
    return docs.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", identity())


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the documents whose identity is the doc_id of a row of ``removed``."""
    removed = broadcast_up_to(saved(removed.select(F.col("doc_id").alias("removed_id")).distinct()), BROADCAST_IDS)
    return docs.join(removed, identity() == removed["removed_id"], "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the ones people labelled as good."""
    scores = score_quality(identified(docs), trusted_documents(spark, sf_dir))
    return without(docs, scores.where(~F.col("accepted")))


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one holds."""
    kept = drop_repeated_lines(identified(docs))
    changed = {"doc_id": F.col("row")["given_id"], "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones, once."""
    first = without(docs, similar_documents(identified(docs)).where(F.col("doc_id") != F.col("component_id")))
    return first.withColumn("identity", identity()).withColumn("digest", F.md5(F.coalesce("text", F.lit("")))) \
        .dropDuplicates(["identity", "digest"]).select(*docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return without(docs, contamination(identified(docs), read_documents(spark, sf_dir, "benchmark")).where("contaminated"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens, n_bytes): token ids as little-endian 32-bit integers, their number,
    and the length of the text that they decode to."""
    # Saved in between, as two Python steps in one task would need two workers, each with its own memory.
    decoded = decode_documents(saved(encode_documents(docs, vocabulary_ranks())), vocabulary_ranks())
    return decoded.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.length("bytes").cast("long").alias("n_bytes"))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", keep_new_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmarks", keep_clean_of_benchmarks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns what the last one wrote."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        path = new_folder(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
