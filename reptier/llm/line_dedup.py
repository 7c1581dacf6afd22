"""Drop lines that earlier documents already hold, by probing a sharded minimal perfect hash.

Keys of lines that stand in several documents are counted once, then indexed in shards. A shard
is a minimal perfect hash, which gives each of its keys a number of its own without storing the
key, and arrays by that number: a fingerprint that tells strangers apart, the count, and the
first document. Documents send only line hashes to the shards, never lines, and no list of a
key's documents is ever built. The few keys so frequent that they would flood one shard form a
small shard of their own, of which there are many copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reptier.llm.byte_words import mixed
from reptier.llm.common import BLANKS, lower_ascii, read_documents, saved

MIN_CHARACTERS = 10
#: Line hashes that meet in one shard, at most about.
SHARD_LINES = 500_000
#: A key is frequent when it has at least one in so many of the repeated lines, so there are
#: never more frequent keys than this.
FREQUENT_SHARE = 1000
#: Bits per key and level of the perfect hash.
ROOM = 2.0
#: Rows without an id count as one document that comes after all others.
NO_ID = (1 << 63) - 1

LINE_FIELDS = "shard long, doc_key long, line int, owner long, hash long, print long"
SHARD_FIELDS = "shard long, levels array<binary>, prints binary, counts binary, firsts binary"


def level_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot for each (hash, fingerprint) row of ``keys``, another one on each level."""
    return (mixed(keys[:, 0] + keys[:, 1] * np.array([2 * level + 1], np.uint64)) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays by level. A key is placed on the first level where no other key left over from
    the level before shares its slot; the number of set bits before it is its own number."""
    levels: list[np.ndarray] = []
    while len(keys):
        size = int(len(keys) * ROOM) + 8
        slots = level_slots(keys, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[slots]]
    return levels


def perfect_hash(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The number of each key. A key that was not indexed gets -1 or some other key's number."""
    numbers, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        slots = level_slots(keys[left], level, len(alone))
        placed = alone[slots]
        numbers[left[placed]] = before + np.cumsum(alone)[slots[placed]] - 1
        before += int(alone.sum())
        left = left[~placed]
    return numbers


def key_rows(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy().view(np.uint64) for c in ("hash", "print")], axis=1)


def build_shard(table: pa.Table) -> pa.Table:
    """One row with the perfect hash of the shard's keys and the arrays it points into."""
    keys = key_rows(table)
    levels = build_perfect_hash(keys)
    order = np.argsort(perfect_hash(keys, levels))
    packed = [(np.uint32(len(x)).tobytes() + np.packbits(x).tobytes()) for x in levels]
    arrays = [np.ascontiguousarray(table[c].to_numpy()[order]).tobytes() for c in ("print", "lines", "first")]
    return pa.table({"shard": table["shard"][:1], "levels": pa.array([packed], pa.list_(pa.binary())),
                     **{c: pa.array([x], pa.binary()) for c, x in zip(("prints", "counts", "firsts"), arrays)}})


def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
    """(doc_key, line) of the lines whose key is indexed and was first held by another document."""
    drop = np.zeros(len(lines), bool)
    if len(shard) and len(lines):
        levels = [np.unpackbits(np.frombuffer(x, np.uint8, offset=4), count=int(np.frombuffer(x, np.uint32, 1)[0])).astype(bool)
                  for x in shard["levels"][0].as_py()]
        prints, firsts = (np.frombuffer(shard[c][0].as_py(), np.int64) for c in ("prints", "firsts"))
        numbers = perfect_hash(key_rows(lines), levels)
        drop = (numbers >= 0) & (prints[numbers] == lines["print"].to_numpy()) & (firsts[numbers] != lines["owner"].to_numpy())
    return lines.select(["doc_key", "line"]).filter(pa.array(drop))


def line_keys(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """(doc_key, owner, line, hash, print) of every line that is long enough to be dropped. The
    key is the line without white space at its ends and with A-Z in lower case."""
    return (docs.select("doc_key", F.coalesce("doc_id", F.lit(NO_ID)).alias("owner"),
                        F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .withColumn("key", lower_ascii(F.btrim("content", F.lit(BLANKS))))
            .where(F.length("key") >= min_characters)
            .select("doc_key", "owner", "line", F.xxhash64("key").alias("hash"),
                    F.xxhash64(F.lit("print"), "key").alias("print")))


def repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """(doc_key, line): the lines whose key an earlier document holds."""
    spark = docs.sparkSession
    lines = saved(line_keys(docs, min_characters))
    repeated = saved(lines.groupBy("hash", "print")
                     .agg(F.count("*").alias("lines"), F.min("owner").alias("first"), F.max("owner").alias("last"))
                     .where(F.col("first") < F.col("last")).drop("last"))
    copies = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = lines.count() // SHARD_LINES + copies
    total = repeated.agg(F.sum("lines")).first()[0] or 0
    frequent = F.broadcast(repeated.where(F.col("lines") * FREQUENT_SHARE >= total).select("hash", "print", F.lit(True).alias("frequent")))
    own_shard = F.pmod("hash", F.lit(shards))
    keys = repeated.join(frequent, ["hash", "print"], "left").withColumn(
        "shard", F.explode(F.when(F.col("frequent"), F.sequence(F.lit(-copies), F.lit(-1))).otherwise(F.array(own_shard))))
    index = keys.select("shard", "hash", "print", "lines", "first").groupBy("shard").applyInArrow(build_shard, SHARD_FIELDS)
    sent = lines.join(frequent, ["hash", "print"], "left").withColumn(
        "shard", F.when(F.col("frequent"), -1 - F.pmod("doc_key", F.lit(copies))).otherwise(own_shard))
    return (sent.select("shard", "doc_key", "line", "owner", "hash", "print").groupBy("shard")
            .cogroup(index.groupBy("shard")).applyInArrow(probe_shard, "doc_key long, line int"))


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """(doc_id, kept, n_lines, n_dropped, row) of every document, ``kept`` being its text without
    the lines that an earlier document holds, and ``row`` all columns as they came. Earlier means
    a smaller doc_id; within one document, repeated lines stay. A null text is an empty one,
    which is one empty line."""
    docs = (docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("doc_key", F.xxhash64("doc_id", "text")))
    dropped = repeated_lines(docs, min_characters).groupBy("doc_key").agg(F.collect_set("line").alias("dropped"))
    lines = F.split("text", "\n")
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(F.array_except(every, "dropped"), lambda i: F.get(lines, i)), "\n"))
    return docs.join(dropped, "doc_key", "left").select(
        "doc_id", kept.alias("kept"), F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), "row")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after dropping, and the digest of what stays, for every document."""
    kept = drop_repeated_lines(read_documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
