"""Properties of the ranking and report jobs."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from reptier.operators.tiers import add_weighted_tiers
from reptier.plans import ranking
from reptier.sources.warehouse import Warehouse
from tests.compare import assert_same_rows


def _expected_tiers(rows, tiers=4):
    """Exact fractions over each group, ordered by (score, id)."""
    out = {}
    groups = {}
    for g, i, score, w in rows:
        groups.setdefault(g, []).append((score, i, w))
    for g, members in groups.items():
        members.sort()
        total = sum(w for *_, w in members)
        running = 0
        for score, i, w in members:
            running += w
            if w == 0 or total == 0:
                out[i] = -1
                continue
            pos = Fraction(2 * running - w, 2 * total)
            out[i] = 1 + sum(pos > Fraction(k, tiers) for k in range(1, tiers))
    return out


def test_tiers_match_exact_fractions(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = rng.randrange(40)
        # Small integer weights and coarse scores make exact boundary hits and ties common.
        rows.append((g, i, rng.randrange(5), rng.choice([0, 1, 2, 3, 4, 8])))
    df = spark.createDataFrame(rows, "g int, id int, score int, w bigint")
    got = {r.id: r.t for r in add_weighted_tiers(df, ["g"], [("t", "w", ["score", "id"])]).collect()}
    assert got == _expected_tiers(rows)
    for tiers in (2, 5):
        got = {r.id: r.t for r in
               add_weighted_tiers(df, ["g"], [("t", "w", ["score", "id"])], tiers).collect()}
        assert got == _expected_tiers(rows, tiers)


def test_scaling_weights_changes_nothing(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(10), i, rng.randrange(50), rng.randrange(20)) for i in range(800)]
    df = spark.createDataFrame(rows, "g int, id int, score int, w bigint")
    spec = [("t", "w", ["score", "id"])]
    base = {r.id: r.t for r in add_weighted_tiers(df, ["g"], spec).collect()}
    scaled = df.withColumn("w", F.col("w") * 7)
    assert {r.id: r.t for r in add_weighted_tiers(scaled, ["g"], spec).collect()} == base


def test_ranks_do_not_fall_as_the_score_rises(spark, sf001):
    ranks = ranking.rank_rows_by_category(Warehouse(spark, sf001)).where(F.col("NumOfCalls") > 0)
    from pyspark.sql import Window
    w = Window.partitionBy(*ranking.PEER_GROUP).orderBy("RegFromCalls", "NumOfReg", "EmployeeID")
    falls = ranks.select((F.col("RankRegFromCalls") < F.lag("RankRegFromCalls").over(w)).alias("f"))
    assert falls.where("f").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = ranking.rank_history(wh).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = ranking.rank_history(wh).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(three, seventeen)
