"""Connected components of links between ids, computed where the links are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reptier.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    In each round every id joins its smallest neighbour, and the links are drawn anew between
    what has been joined. At least half of the ids that still have links vanish in a round, so
    long chains take few rounds too.
    """
    ids = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    labels = saved(ids.withColumn("component", F.col("id")))
    links = saved(links.where(F.col("a") != F.col("b")).select("a", "b"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("parent")))
        labels = saved(labels.join(parents.withColumnRenamed("a", "component"), "component", "left")
                       .select("id", F.coalesce("parent", "component").alias("component")))
        links = saved(links.join(parents, "a").select(F.col("parent").alias("x"), F.col("b").alias("a"))
                      .join(parents, "a").select(F.col("x").alias("a"), F.col("parent").alias("b"))
                      .where(F.col("a") != F.col("b")).distinct())
    return labels
