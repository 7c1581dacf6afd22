"""Fair comparisons: what an experiment changed, how reps do apart from the calls they were given, and
at what prices each rank sells."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reptier import config
from reptier.functions.dates import week_start
from reptier.functions.labels import rank_label
from reptier.functions.rates import ratio, share
from reptier.functions.segments import canonical_key
from reptier.operators.tiers import add_running_sums
from reptier.plans import kpi as kpi_plans
from reptier.plans import ranking
from reptier.sources import tables
from reptier.sources.warehouse import Warehouse, day_of, days_between


def checked_arms(arms: DataFrame) -> DataFrame:
    """(EmployeeID, arm) of an experiment; an assignment that names a rep twice is an error."""
    arms = arms.select("EmployeeID", "arm")
    twice = arms.groupBy("EmployeeID").count().where("count > 1").select("EmployeeID").limit(5).collect()
    if twice:
        raise ValueError(f"the assignment names reps more than once: {', '.join(str(r[0]) for r in twice)}")
    return arms


def experiment_effect(kpi: DataFrame, period_from: dt.date = dt.date(2025, 5, 4), period_to: dt.date = dt.date(2025, 6, 28),
                      arms: DataFrame | None = None) -> DataFrame:
    """What an experiment added to revenue per call in each segment: the change of the test reps from the
    time before, less the change of the control reps.

    "Before" is as many days just before the period. An arm's rate is a ratio of sums over reps, so its
    variance comes from how far each rep is off the arm's rate. ``arms`` assigns reps (EmployeeID, arm
    'test' or 'control'); by default odd ids are the test. Reps without an arm are left out. Only
    activity from the start of "before" is used, so ``kpi`` may hold no more than that.
    """
    days = (period_to - period_from).days + 1
    during = F.col("Date") >= F.lit(period_from)
    rows = kpi.where(F.col("SemesterCategory").isNotNull()
                     & F.col("Date").between(F.lit(period_from - dt.timedelta(days=days)), F.lit(period_to)))
    rows = (rows.withColumn("arm", F.when(F.col("EmployeeID") % 2 == 0, "control").otherwise("test")) if arms is None
            else rows.join(checked_arms(arms), "EmployeeID"))
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast("double")
    sums = {"sov": ("ActualStatCRMCourseSOV", during), "calls": ("Calls", during),
            "sov_before": ("ActualStatCRMCourseSOV", ~during), "calls_before": ("Calls", ~during)}
    reps = rows.groupBy("SemesterCategory", "arm", "EmployeeID").agg(*[total(*of).alias(name) for name, of in sums.items()])
    per_arm = reps.groupBy("SemesterCategory", "arm").agg(
        F.count("*").alias("reps"), *[F.sum(name).alias(f"all_{name}") for name in sums]) \
        .select("*", ratio("all_sov", "all_calls").alias("rate"), ratio("all_sov_before", "all_calls_before").alias("rate_before"))
    off = ratio(F.col("sov") - F.col("rate") * F.col("calls"), "all_calls") \
        - ratio(F.col("sov_before") - F.col("rate_before") * F.col("calls_before"), "all_calls_before")
    # An arm has two rows per segment at most, so this join sends no rep twice.
    spread = (reps.join(F.broadcast(per_arm), ["SemesterCategory", "arm"])
              .groupBy("SemesterCategory", "arm", "reps", "rate", "rate_before").agg(F.sum(off * off).alias("squares"))
              .select("SemesterCategory", "arm", "reps", (F.col("rate") - F.col("rate_before")).alias("change"),
                      ratio(F.col("squares") * F.col("reps"), F.col("reps") - 1).alias("variance")))
    of = lambda arm, column: F.max(F.when(F.col("arm") == arm, F.col(column)))
    return (spread.groupBy("SemesterCategory").agg(
        F.coalesce(of("test", "reps"), F.lit(0)).alias("test_reps"), F.coalesce(of("control", "reps"), F.lit(0)).alias("control_reps"),
        (of("test", "change") - of("control", "change")).alias("effect"),
        F.sqrt(of("test", "variance") + of("control", "variance")).alias("std_error"))
        .where("test_reps + control_reps > 0")
        .select("*", (F.col("effect") - 1.96 * F.col("std_error")).alias("low"),
                (F.col("effect") + 1.96 * F.col("std_error")).alias("high")))


def mix_adjusted_efficiency(kpi: DataFrame, prior: float = 5.0, tolerance: float = 1e-12) -> DataFrame:
    """Each rep's orders against what an average rep would win with the same calls.

    Every cell (segment and language) has a rate of orders per call and every rep a factor, such that a
    cell's orders are the sum of its calls * rate * factor, and a rep's factor is (orders + prior) /
    (expected + prior). ``prior`` draws reps with few orders towards 1. The rates are the maximum of a
    concave function of their logarithms, which Newton's method finds in a few steps. A step is one
    aggregate over the reps; only sums per pair of cells, which the dimensions bound, reach the driver.
    """
    named = F.col("SemesterCategory").isNotNull() & F.col("LanguageName").isNotNull()
    in_cell = (kpi.where(named).groupBy("EmployeeID", "SemesterCategory", "LanguageName")
               .agg(F.sum("Calls").alias("Calls"), F.greatest(F.sum("Orders"), F.lit(0)).alias("Orders")).where("Calls > 0"))
    reps = tables.materialise(in_cell.groupBy("EmployeeID").agg(
        F.sum("Calls").alias("Calls"), F.sum("Orders").alias("Orders"), F.collect_list(F.struct(
            F.struct("SemesterCategory", "LanguageName").alias("cell"), "Calls", "Orders")).alias("cells")))
    won = reps.select(F.inline("cells")).groupBy("cell").agg(F.sum("Orders").alias("orders"), F.sum("Calls").alias("calls")).collect()
    # Calls of cells without an order are worth nothing, so those cells need no rate.
    cells = [row for row in won if row["orders"]]
    if not cells:
        return reps.select("EmployeeID", "Calls", "Orders", F.lit(0.0).alias("Expected"), F.lit(1.0).alias("Factor"))
    named = [F.struct(*[F.lit(value).alias(name) for name, value in row["cell"].asDict().items()]) for row in cells]
    number = F.create_map(*[part for i, cell in enumerate(named) for part in (cell, F.lit(i))])
    numbered = F.transform("cells", lambda c: F.struct(number[c["cell"]].alias("cell"), c["Calls"].cast("double").alias("calls")))
    reps = tables.materialise(reps.withColumn("cells", F.filter(numbered, lambda c: c["cell"].isNotNull())))

    orders = np.array([float(row["orders"]) for row in cells])
    logs = np.log(orders / np.array([float(row["calls"]) for row in cells]))
    for _ in range(100):
        slope, curve = _newton_sums(_with_factor(reps, np.exp(logs), prior), np.exp(logs))
        step = np.linalg.solve(curve, orders - slope)
        logs += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < tolerance:
            break
    return _with_factor(reps, np.exp(logs), prior).select("EmployeeID", "Calls", "Orders", "Expected", "Factor")


def _with_factor(reps: DataFrame, rates: np.ndarray, prior: float) -> DataFrame:
    rate = F.array(*[F.lit(float(r)) for r in rates])
    expected = F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["calls"] * rate[c["cell"]])
    return reps.withColumn("Expected", expected).withColumn("Factor", (F.col("Orders") + prior) / (F.col("Expected") + prior)) \
        .withColumn("pull", F.col("Factor") / (F.col("Expected") + prior))


def _newton_sums(reps: DataFrame, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the cells' orders should be under ``rates``, and how that changes with each log rate."""
    pairs = F.flatten(F.transform("cells", lambda a: F.transform("cells", lambda b: F.struct(
        a["cell"].alias("a"), b["cell"].alias("b"), (F.col("pull") * a["calls"] * b["calls"]).alias("value")))))
    single = F.transform("cells", lambda a: F.struct(a["cell"].alias("a"), F.lit(-1).alias("b"), (F.col("Factor") * a["calls"]).alias("value")))
    sums = reps.select(F.inline(F.concat(pairs, single))).groupBy("a", "b").agg(F.sum("value").alias("value")).collect()
    slope, curve = np.zeros(len(rates)), np.zeros((len(rates), len(rates)))
    for a, b, value in sums:
        if b < 0:
            slope[a] = rates[a] * value
        else:
            curve[a, b] = -rates[a] * rates[b] * value
    return slope, curve + np.diag(slope)


def new_orders(wh: Warehouse, kpi_from: dt.date = config.KPI_FROM, as_of: dt.date = config.AS_OF) -> DataFrame:
    """The single order rows that the KPI table sums up, repeats included: new business of known
    languages and reps, rostered that week, in a canonical segment."""
    types = wh.order_type_dim.where(F.col("OrderTypeName") == config.NEW_ORDER_TYPE)
    names = wh.semester_dim.select(F.col("gk_semester").alias("key"), F.col("Category").alias("SemesterCategory"))
    return (wh.rep_orders.where(days_between(kpi_from, as_of)).join(types, "SubOrderTypeID", "left_semi")
            .join(wh.semester_dim, "gk_semester").withColumn("key", canonical_key("Category"))
            .where(F.col("key") != config.UNMAPPED_KEY).withColumn("RankDate", week_start(day_of("Date")))
            .join(wh.language_dim, F.col("MainLanguageID") == F.col("LanguageID"), "left_semi")
            .join(wh.rep_dim, "EmployeeID", "left_semi")
            .join(wh.rep_roster.withColumnRenamed("Date", "RankDate"), ["EmployeeID", "RankDate"], "left_semi")
            .join(F.broadcast(names), "key"))


def rank_price_bands(orders: DataFrame, ranks: DataFrame) -> DataFrame:
    """Orders of each segment and calls rank by price band, to see whether higher ranks sell dearer courses.

    A segment's bands are cut at the least values that a quarter, half and three quarters of its order
    rows do not exceed, so equal values share a band. The cuts are exact: rows are first counted per
    value, and the counts are summed up over ranges of values, never over a whole segment.
    """
    cents = (F.col("StatSOVCRM") * 100).cast("bigint").cast("double")
    rows = (orders.where((F.col("OrderCounter") > 0) & F.col("StatSOVCRM").isNotNull())
            .withColumn("value", cents / F.col("OrderCounter")))
    week = ranks.select("EmployeeID", "MainLanguageID", F.col("gk_semester").alias("key"), F.col("Date").alias("RankDate"),
                        "RankRegFromCalls")
    # One row per price is left of each group, so what follows works on prices, not orders.
    priced = (rows.groupBy("EmployeeID", "MainLanguageID", "key", "SemesterCategory", "RankDate", "value")
              .agg(F.count("*").alias("rows"), F.sum("OrderCounter").alias("orders"), F.sum("StatSOVCRM").alias("SOV"))
              .join(week, ["EmployeeID", "MainLanguageID", "key", "RankDate"], "left")
              .groupBy("SemesterCategory", rank_label("RankRegFromCalls").alias("RankCalls"), "value")
              .agg(F.sum("rows").alias("rows"), F.sum("orders").alias("orders"), F.sum("SOV").alias("SOV")))
    counts = priced.groupBy("SemesterCategory", "value").agg(F.sum("rows").alias("rows"))
    reached = add_running_sums(counts, ["SemesterCategory"], [("reached", "rows", ["value"], F.floor(F.col("value") / 10_000))])
    cut = lambda k: F.min(F.when(4 * F.col("reached.running") >= k * F.col("reached.total"), F.col("value")))
    cuts = reached.groupBy("SemesterCategory").agg(F.array(cut(1), cut(2), cut(3)).alias("cuts"))
    band = (1 + F.size(F.filter("cuts", lambda c: c < F.col("value")))).cast("int")
    bands = (priced.join(F.broadcast(cuts), "SemesterCategory").groupBy("SemesterCategory", "RankCalls", band.alias("band"))
             .agg(F.sum("orders").alias("orders"), F.sum("SOV").cast("decimal(28,2)").alias("SOV")))
    return bands.select("*", share("orders", "SemesterCategory", "RankCalls").alias("order_share"),
                        ratio("SOV", "orders").alias("mean_value"))


_EXPERIMENT_ROWS_SQL = f"""
SELECT SemesterCategory, EmployeeID, EmployeeID % 2 = 1 AS test,
  coalesce(sum(ActualStatCRMCourseSOV) FILTER (Date >= DATE '2025-05-04'), 0)::DOUBLE AS s1,
  coalesce(sum(Calls) FILTER (Date >= DATE '2025-05-04'), 0)::DOUBLE AS c1,
  coalesce(sum(ActualStatCRMCourseSOV) FILTER (Date < DATE '2025-05-04'), 0)::DOUBLE AS s0,
  coalesce(sum(Calls) FILTER (Date < DATE '2025-05-04'), 0)::DOUBLE AS c0
FROM ({kpi_plans.KPI_DAILY_SQL}) WHERE Date BETWEEN DATE '2025-03-09' AND DATE '2025-06-28' AND SemesterCategory IS NOT NULL
GROUP BY ALL
"""

EXPERIMENT_EFFECT_SQL = f"""
WITH reps AS ({_EXPERIMENT_ROWS_SQL}),
arms AS (
  SELECT SemesterCategory, test, count(*) AS n, nullif(sum(c1), 0) AS calls1, nullif(sum(c0), 0) AS calls0,
    sum(s1) / nullif(sum(c1), 0) AS r1, sum(s0) / nullif(sum(c0), 0) AS r0
  FROM reps GROUP BY SemesterCategory, test),
spread AS (
  SELECT SemesterCategory, test, any_value(n) AS n, any_value(r1 - r0) AS change,
    any_value(n / nullif(n - 1, 0)) * sum(((s1 - r1 * c1) / calls1 - (s0 - r0 * c0) / calls0) ** 2) AS v
  FROM reps JOIN arms USING (SemesterCategory, test) GROUP BY SemesterCategory, test)
SELECT coalesce(t.SemesterCategory, c.SemesterCategory) AS SemesterCategory,
  coalesce(t.n, 0) AS test_reps, coalesce(c.n, 0) AS control_reps, t.change - c.change AS effect, sqrt(t.v + c.v) AS std_error,
  effect - 1.96 * std_error AS low, effect + 1.96 * std_error AS high
FROM (FROM spread WHERE test) t FULL JOIN (FROM spread WHERE NOT test) c ON t.SemesterCategory = c.SemesterCategory
"""

RANK_PRICE_BANDS_SQL = f"""
WITH priced AS (
  SELECT {ranking.SEGMENT_KEY_SQL} AS key, EmployeeID, MainLanguageID, OrderCounter, StatSOVCRM,
    CAST(CAST(o.Date AS DATE) - CAST(dayofweek(o.Date) AS INTEGER) AS DATE) AS Date,
    CAST(StatSOVCRM * 100 AS BIGINT) / OrderCounter AS value
  FROM rep_orders o JOIN semester_dim USING (gk_semester) JOIN order_type_dim USING (SubOrderTypeID)
  WHERE OrderTypeName = 'New' AND OrderCounter > 0 AND StatSOVCRM IS NOT NULL AND key <> -1
    AND o.Date >= DATE '2024-01-01' AND o.Date < DATE '2025-07-01'),
kept AS (
  SELECT s.Category AS SemesterCategory, p.*,
    coalesce(replace('R' || k.RankRegFromCalls, 'R-1', 'Unranked'), 'NA') AS RankCalls
  FROM priced p SEMI JOIN rep_roster USING (EmployeeID, Date) SEMI JOIN rep_dim USING (EmployeeID)
  SEMI JOIN language_dim ON LanguageID = p.MainLanguageID
  JOIN semester_dim s ON s.gk_semester = p.key
  LEFT JOIN ({ranking.RANK_HISTORY_SQL}) k ON (k.EmployeeID, k.MainLanguageID, k.gk_semester, k.Date) = (p.EmployeeID, p.MainLanguageID, p.key, p.Date)),
cuts AS (SELECT SemesterCategory, quantile_disc(value, [0.25, 0.5, 0.75]) AS cuts FROM kept GROUP BY 1)
SELECT SemesterCategory, RankCalls, CAST(1 + len(list_filter(cuts, lambda c: c < value)) AS INTEGER) AS band,
  CAST(sum(OrderCounter) AS BIGINT) AS orders, CAST(sum(StatSOVCRM) AS DECIMAL(28, 2)) AS SOV,
  100.0 * sum(OrderCounter) / sum(sum(OrderCounter)) OVER (PARTITION BY SemesterCategory, RankCalls) AS order_share,
  CAST(sum(StatSOVCRM) AS DOUBLE) / sum(OrderCounter) AS mean_value
FROM kept JOIN cuts USING (SemesterCategory) GROUP BY SemesterCategory, RankCalls, band
"""
