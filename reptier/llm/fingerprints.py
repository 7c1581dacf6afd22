"""Document fingerprints from closed syncmers.

A run of three words is a closed syncmer when the word with the smallest hash stands at one of
its ends. Whether a run is chosen depends on its own words alone, so a passage keeps its anchors
wherever it is copied and whatever surrounds it. The fingerprint holds the smallest hashes of a
text's syncmers, and the likeness of two fingerprints estimates how much of both texts is shared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reptier.llm.common import id_and_text, read_documents

#: Hashes in a fingerprint.
SKETCH_SIZE = 64
#: Documents that are ordered together when each one's successor is looked up; more in a corpus that
#: would need over BLOCK * BLOCK such runs.
RUN_DOCUMENTS = 5_000
#: Bounds between runs that are compared with an id at once.
BLOCK = 256


def word_values(text: Column) -> Column:
    """Hashes of the words, after two that stand for the start of the text, so that texts of one
    or two words have a syncmer too."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return F.transform(F.concat(F.array(F.lit(""), F.lit("")), words), lambda w: F.xxhash64(w))


def syncmers(values: Column) -> Column:
    """(position, hash) of the closed syncmers among runs of three ``values``."""
    run = lambda i: (F.get(values, i), F.get(values, i + 1), F.get(values, i + 2))
    at = lambda i: F.struct(i.alias("position"), F.xxhash64(*run(i)).alias("hash"))
    places = F.filter(F.sequence(F.lit(0), F.size(values) - 3), lambda i: reduce(
        Column.__or__, (run(i)[1] >= end for end in (run(i)[0], run(i)[2]))))
    return F.when(F.size(values) > 2, F.transform(places, at)).otherwise(
        F.array().cast("array<struct<position:int,hash:bigint>>"))


def anchors(docs: DataFrame) -> DataFrame:
    """(doc_id, position, hash) of every syncmer, for matching passages by position. Positions
    count words from 0, and the first two runs begin before the text."""
    values = id_and_text(docs).select("doc_id", word_values(F.col("text")).alias("values"))
    return values.select("doc_id", F.inline(syncmers(F.col("values")))).withColumn("position", F.col("position") - 2)


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the smallest distinct syncmer hashes of the column ``text`` in ``name``."""
    hashes = F.transform(syncmers(F.col("values")), lambda s: F.shiftrightunsigned(s["hash"], 32))
    return (df.withColumn("values", word_values(F.col(text)))
            .withColumn(name, F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)).drop("values"))


def as_string(sketch: Column) -> Column:
    """Eight hexadecimal digits for each hash; an empty text has an empty fingerprint."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of common hashes among the smallest of both sketches, from 0 to 1: an estimate
    of the Jaccard similarity of both syncmer sets. Two empty sketches are equal."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(common / F.size(smallest))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` taken from the next document in descending order of doc_id,
    and for the last document from the first. Rows without a doc_id come last.

    Documents are cut into runs, each bounded by the highest id in it. The highest document of each
    run is also sent to the run above it, whose last document it follows, so that all runs are
    independent. Rows that share an id follow each other in the order of their texts.
    """
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull())
    runs = min(ids.count() // RUN_DOCUMENTS + 1, BLOCK * BLOCK)
    highest = ids.repartitionByRange(runs, "doc_id").groupBy(F.spark_partition_id().alias("run")).agg(F.max("doc_id").alias("id"))
    bounds = sorted(row["id"] for row in highest.collect())
    # The block of bounds an id falls into is looked up first, then its place in the block.
    blocks = [bounds[i:i + BLOCK] for i in range(0, len(bounds), BLOCK)] or [[]]
    below = lambda limits: F.size(F.filter(limits, lambda b: b < F.col("doc_id")))
    array = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    block = below(array([b[-1] for b in blocks if b]))
    limits = F.coalesce(F.get(F.array(*map(array, blocks)), block), array([]))
    run = block * BLOCK + below(limits)
    above = F.pmod(run + 1, F.lit(max(len(bounds), 1)))
    leads = F.array_contains(limits, F.col("doc_id"))
    place = lambda number, lent: F.struct(number.alias("run"), F.lit(lent).alias("lent"))
    places = F.when(leads, F.array(place(run, False), place(above, True))).otherwise(F.array(place(run, False)))
    order = Window.partitionBy("run").orderBy("lent", F.desc_nulls_last("doc_id"), "text")
    return (docs.select("*", F.inline(places))
            .select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where(~F.col("lent")).drop("run", "lent"))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited text and of the next document, with their likeness.

    The edited text has its last third replaced by as many characters from the start of the next
    document in descending order of doc_id, or by all of it when it is shorter. A null text is an
    empty one. The row after the last is the first, so a single document follows itself.
    """
    own = with_sketch(id_and_text(docs), "text", "sketch")
    pairs = with_next(own, ["text", "sketch"])
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    both = with_sketch(pairs.withColumn("edited", edited), "edited", "edited_sketch")
    next_sketch = F.coalesce("next_sketch", F.array().cast("array<bigint>"))
    return both.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_string(F.col("sketch")).alias("fingerprint"), as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), next_sketch).alias("near_next"))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of a corpus and how they answer to an edit."""
    return compare_fingerprints(read_documents(spark, root))
