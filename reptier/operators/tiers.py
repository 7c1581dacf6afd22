"""Volume-weighted tiers (quartiles by default) within peer groups.

Rows of a peer group are ordered by a score; each row covers a stretch of the group's total
weight, and its position is the midpoint of that stretch divided by the total:

    position = (running_weight - own_weight / 2) / total_weight

Tier k (1-based) holds positions in ((k-1)/n, k/n], so a lone row lands in the middle tier
and equal scores can land in different tiers. A row with zero weight gets -1. This differs
from ``ntile``, which splits by row count.

The cut is evaluated in exact integer arithmetic: position <= k/n  <=>
``n * (2 * running - weight) <= 2 * k * total``, so positions that fall exactly on a
boundary go to the lower tier without any rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tier_from_position(weight: Column, running: Column, total: Column, tiers: int = 4) -> Column:
    """Tier 1..tiers from running and total weight; -1 when the weight or total is 0."""
    x = F.lit(tiers) * (F.lit(2) * running - weight)
    tier = F.lit(1)
    for k in range(1, tiers):
        tier = tier + (x > F.lit(2 * k) * total).cast("int")
    return (F.when((weight == 0) | (total == 0) | weight.isNull(), F.lit(-1))
            .otherwise(tier).cast("int"))


def add_running_sums(df: DataFrame, group: Sequence[str], specs: Sequence[tuple[str, str, Sequence[str], Column]]
                     ) -> DataFrame:
    """Add a struct (running, total) per spec ``(out_col, weight_col, order_by, ranges)``: the weight of
    a group's rows up to and with this one, and of all.

    No task ever sums a whole group. ``ranges`` is a column that never falls as rows go up the order; it
    cuts a group into stretches that are summed apart. What the stretches weigh is joined to the rows by
    stretch, so the work on a row does not grow with the number of stretches. Both sides use the same
    columns of ``df``, so a shuffle that ends it is done once and read twice.
    """
    # One struct per stretch: rows whose group is NULL in a column meet in a join by equality, and the
    # join finds them where the running sum left them.
    stretches = [F.struct(F.lit(i).alias("spec"), F.struct(*group).alias("group"), ranges.alias("range"))
                 for i, (_, _, _, ranges) in enumerate(specs)]
    weighed = [F.struct(stretch.alias("_stretch"), F.col(weight).cast("bigint").alias("_weight"))
               for stretch, (_, weight, _, _) in zip(stretches, specs)]
    sums = df.select(F.inline(F.array(*weighed))).groupBy("_stretch").agg(F.sum("_weight").alias("_weight"))
    one_spec = Window.partitionBy("_stretch.spec", "_stretch.group")
    reached = F.sum("_weight").over(one_spec.orderBy("_stretch.range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weights = sums.select("_stretch", (reached - F.col("_weight")).alias("_before"), F.sum("_weight").over(one_spec).alias("_total"))

    # The number of tasks is fixed: these rows compress so well that few tasks would get them all to sort.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for (out, weight, order, _), stretch in zip(specs, stretches):
        inside = Window.partitionBy("_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        df = (df.withColumn("_stretch", stretch).repartition(tasks, "_stretch").withColumn(out, F.sum(weight).over(inside))
              .join(weights, "_stretch")
              .withColumn(out, F.struct((F.col("_before") + F.col(out)).alias("running"), F.col("_total").alias("total")))
              .drop("_stretch", "_before", "_total"))
    return df


def add_weighted_tiers(df: DataFrame, group: Sequence[str], specs: Sequence[tuple], tiers: int = 4) -> DataFrame:
    """Add one tier column per spec ``(out_col, weight_col, order_by[, ranges])``, for groups of any size.
    ``ranges`` is as in :func:`add_running_sums`, by default the whole part of the first column of
    ``order_by``."""
    specs = [(out, weight, order, *(rest or [F.floor(order[0])])) for out, weight, order, *rest in specs]
    df = add_running_sums(df, group, specs)
    for out, weight, *_ in specs:
        df = df.withColumn(out, tier_from_position(F.col(weight), F.col(out)["running"], F.col(out)["total"], tiers))
    return df
