"""Mixing sources to target weights without repeating any of them too often.

Every source has a weight. The words of the mix are dealt out by weight, but no source gives more
than a set number of its own sizes (epochs): what a source cannot give is dealt again to the others,
until none is above its limit. Inside a source, all documents are taken equally often, and what is
left over is filled from documents in a seeded random order, the last of them in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reptier.llm.common import broadcast_up_to, read_documents, saved

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix, as a multiple of the size of all documents.
MIX_SIZE = 1.5
#: How often a source, and so each of its documents, may be taken at most.
MAX_EPOCHS = 2
#: Source tables up to so many rows are broadcast, and joined by a shuffle beyond.
BROADCAST_SOURCES = 100_000


def weighted_sources(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(source, source_size, weight) with the weights dealt by the order of the names, null last.

    The names are sorted over many tasks; the number of names in each task gives the places of those
    in the next ones.
    """
    place = F.monotonically_increasing_id()  # the task's number above 33 bits for the place in it
    named = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .orderBy(F.col("source").asc_nulls_last())
                  .select("*", F.shiftright(place, 33).alias("task"), place.bitwiseAND((1 << 33) - 1).alias("place")))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = named.groupBy("task").agg(F.count("*").alias("names")) \
        .select("task", F.coalesce(F.sum("names").over(earlier), F.lit(0)).alias("before"))
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("before") + F.col("place")) % len(weights)).cast("int"))
    return named.join(F.broadcast(tasks), "task").select("source", "source_size", weight.alias("weight"))


def with_targets(sources: DataFrame, total: float, epochs: int) -> DataFrame:
    """``sources`` with the words that each is to give, ``total`` in all or as many as there are.

    A level says how many words one unit of weight stands for. Sources below their level are full;
    the level then rises until no other one fills up. Each step sums over the sources where they
    are, and only the level comes to the driver.
    """
    limit, level, full = F.col("source_size") * epochs, 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * level
        state = sources.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, limit)).alias("given"),
                            F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if state["full"] == full or not state["open"]:
            break
        full, level = state["full"], (total - (state["given"] or 0)) / state["open"]
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, mix_size: float = MIX_SIZE,
                epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``docs``.

    ``size`` counts the words of the text (null: 0), ``target`` is what the source is to give and
    ``taken`` what the mix takes of the document, repeats counted; over a source it adds up to the
    rounded target. A row whose last repeat is partial gives that many of its first words. A null
    source is a source of its own; repeated rows are taken each for itself; sources without words
    give none; an empty table gives an empty mix. The same rows and seed give the same mix.
    """
    # Slots are ranges of a hash: they cut a source of any size into even parts whose order is random.
    spot = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                              .cast("long").alias("size"), spot.alias("spot"), F.shiftright(spot, 48).alias("slot")))
    words = sized.agg(F.sum("size")).first()[0] or 0
    goal = F.round("target").cast("long")
    sources = saved(with_targets(saved(weighted_sources(sized, weights)), words * mix_size, epochs).select(
        "*", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).alias("repeats"))
        .withColumn("rest", goal - F.col("repeats") * F.col("source_size")))
    sources = broadcast_up_to(sources.withColumnRenamed("source", "name"), BROADCAST_SOURCES)

    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("*", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("before"))
    same_source = F.col("source").eqNullSafe(F.col("name"))
    # The one slot of each source in which its rest runs out.
    last = slots.join(sources, same_source) \
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("slot_size"))) \
        .select("name", F.col("slot").alias("last_slot"), (F.col("rest") - F.col("before")).alias("last_rest"))
    sources = broadcast_up_to(saved(sources.join(last.withColumnRenamed("name", "other"), F.col("name").eqNullSafe(F.col("other")), "left")
                                    .drop("other")), BROADCAST_SOURCES)

    in_slot = Window.partitionBy("source", "slot").orderBy("spot", "doc_id", "size")
    reached = F.sum("size").over(in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    part = F.when(F.col("slot") < F.col("last_slot"), F.col("size")) \
        .when(F.col("slot") == F.col("last_slot"),
              F.greatest(F.lit(0), F.least("size", F.col("last_rest") - F.col("reached") + F.col("size")))).otherwise(0)
    return sized.withColumn("reached", reached).join(sources, same_source).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("repeats") * F.col("size") + part).alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the standard mix takes."""
    return mix_sources(read_documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")
