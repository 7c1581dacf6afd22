"""Do the ranks hold up? What late rows change about them, and whether they foretell results.

Both jobs read each fact once: its rows are summed by week, and the weekly sums are dealt to all the
windows in which they count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reptier import config
from reptier.functions import dates
from reptier.functions.rates import ratio
from reptier.functions.segments import canonical_key
from reptier.operators.trailing import week_buckets, window_days_span, window_sums
from reptier.plans import ranking
from reptier.sources.warehouse import Warehouse

VOLUMES = ["NumOfContacted", "NumOfReg", "NumOfCalls"]


def _volumes(window: str) -> list[Column]:
    """The sums of one window as the ranks take them: activity without a category counts for nothing."""
    return [F.when(F.col("Category").isNull(), 0).otherwise(F.col(f"{window}_{n}")).cast("bigint").alias(n) for n in VOLUMES]


def rank_restatements(wh: Warehouse, as_of: dt.date = config.AS_OF,
                      backfill_from: dt.date = config.BACKFILL_FROM) -> DataFrame:
    """Rank rows that late rows changed: the ranks as they could be known at the end of the snapshot
    Sunday ("then") and as they are today ("now").

    A late row can move peers who have none themselves, so both versions are ranked in full. Rows are
    matched by the category as stored, so unmapped categories stay apart. A rank row that only exists
    now has no ranks "then".
    """
    first, last = dates.snapshot_range(as_of, backfill_from)
    days = config.WINDOW_DAYS
    rows = ranking.counted_rows(wh, *window_days_span(first, last, days), with_load_time=True)
    # The first Sunday that knew a row, where that is not the first one that counts it.
    next_sunday = lambda day: F.next_day(F.date_sub(day, 1), "SUN")
    loaded, due = next_sunday(F.to_date("LoadedAt")), next_sunday(F.col("day"))
    buckets = week_buckets(rows.withColumn("known_from", F.when(loaded > due, loaded)), [*ranking.KEY, "known_from"],
                           ranking.rank_measures(), "day")
    known = F.coalesce(F.col("known_from") <= F.col("Date"), F.lit(True))
    counts = window_sums(buckets, ranking.KEY, VOLUMES, {"now": (-days, 0, F.lit(True)), "then": (-days, 0, known)}, first, last)
    version = lambda name: F.struct(F.lit(name).alias("version"), *_volumes(name))
    both = counts.select("Date", *ranking.KEY, F.inline(F.filter(
        F.array(version("now"), F.when(F.col("then"), version("then"))), lambda v: v.isNotNull())))
    ranked = ranking.rank_keys(ranking.rostered_from_counts(wh, both), apart=["version"])
    rank = lambda name, column: F.max(F.when(F.col("version") == name, F.col(column)))
    compared = ranked.groupBy("Date", *ranking.KEY).agg(
        rank("then", "RankRegFromCalls").alias("calls_rank_then"), rank("now", "RankRegFromCalls").alias("calls_rank_now"),
        rank("then", "RankRegFromContacted").alias("contacts_rank_then"),
        rank("now", "RankRegFromContacted").alias("contacts_rank_now"))
    same = F.col("calls_rank_then").eqNullSafe(F.col("calls_rank_now")) \
        & F.col("contacts_rank_then").eqNullSafe(F.col("contacts_rank_now"))
    return compared.where(~same).select("Date", "EmployeeID", "Category", "MainLanguageID", "calls_rank_then",
                                        "calls_rank_now", "contacts_rank_then", "contacts_rank_now")


def rank_backtest(wh: Warehouse, window_weeks: Sequence[int] = (4, 10, 26), horizon: int = 28,
                  as_of: dt.date = config.AS_OF, backfill_from: dt.date = config.BACKFILL_FROM) -> DataFrame:
    """What reps of each calls rank did in the ``horizon`` days (whole weeks) after the snapshot, for ranks over
    trailing windows of several lengths.

    Each rank row is followed in its own category and language, whether the rep was rostered then or
    not. Only snapshots whose horizon is over count.
    """
    first, last = dates.snapshot_range(as_of - dt.timedelta(days=horizon + 1), backfill_from)
    longest = 7 * max(window_weeks)
    rows = ranking.counted_rows(wh, first - dt.timedelta(days=longest), last + dt.timedelta(days=horizon), with_revenue=True)
    buckets = week_buckets(rows, ranking.KEY, ranking.rank_measures(with_revenue=True), "day")
    always = F.lit(True)
    sums = window_sums(buckets, ranking.KEY, [*VOLUMES, "TrailingSOV"],
                       {**{f"w{w}": (-7 * w, 0, always) for w in window_weeks}, "next": (1, horizon, always)}, first, last)
    later = {"calls": "NumOfCalls", "orders": "NumOfReg", "SOV": "TrailingSOV"}
    later = [F.when(F.col("Category").isNull(), 0).otherwise(F.col(f"next_{n}")).alias(out) for out, n in later.items()]
    windows = [F.when(F.col(f"w{w}"), F.struct(F.lit(w).alias("window_weeks"), *_volumes(f"w{w}"))) for w in window_weeks]
    keys = sums.select("Date", *ranking.KEY, *later, F.inline(F.filter(F.array(*windows), lambda w: w.isNotNull())))
    ranked = ranking.rank_keys(ranking.rostered_from_counts(wh, keys), contacts=None, apart=["window_weeks"])
    return (ranked.groupBy("window_weeks", canonical_key("Category").alias("gk_semester"), "RankRegFromCalls")
            .agg(F.count("*").alias("rank_rows"), F.sum("calls").alias("calls"), F.sum("orders").alias("orders"),
                 F.sum("SOV").cast("decimal(28,2)").alias("SOV"))
            .select("*", ratio("orders", "calls", 100.0).alias("OrdersPerCall"), ratio("SOV", "calls").alias("SOVperCall")))


RANK_RESTATEMENTS_SQL = f"""
WITH late AS ({ranking.ranked_sql(ranking.trailing_counts_sql(known="LoadedAt < S + 1"))}),
today AS ({ranking.RANKED_BY_CATEGORY_SQL})
SELECT today.Date, today.EmployeeID, today.Category, today.MainLanguageID,
  late.RankRegFromCalls AS calls_rank_then, today.RankRegFromCalls AS calls_rank_now,
  late.RankRegFromContacted AS contacts_rank_then, today.RankRegFromContacted AS contacts_rank_now
FROM today LEFT JOIN late ON (today.Date, today.EmployeeID, today.MainLanguageID) = (late.Date, late.EmployeeID, late.MainLanguageID)
  AND today.Category IS NOT DISTINCT FROM late.Category
WHERE calls_rank_then IS DISTINCT FROM calls_rank_now OR contacts_rank_then IS DISTINCT FROM contacts_rank_now
"""

_RANKED_OVER_SQL = " UNION ALL BY NAME ".join(
    f"SELECT CAST({weeks} AS INTEGER) AS window_weeks, * FROM ({ranking.ranked_sql(ranking.trailing_counts_sql(7 * weeks))})"
    for weeks in (4, 10, 26))

RANK_BACKTEST_SQL = f"""
WITH ranks AS (SELECT * FROM ({_RANKED_OVER_SQL}) WHERE Date + 28 < DATE '2025-07-01'),
results AS (
  SELECT Date, EmployeeID, gk_semester, MainLanguageID, 1 AS calls, 0 AS orders, 0 AS earned FROM rep_calls
  UNION ALL
  SELECT Date, EmployeeID, gk_semester, MainLanguageID, 0, 1, coalesce(ActualStatCRMCourseSOV, 0) FROM rep_orders),
followed AS (
  SELECT r.Date, r.EmployeeID, r.Category, r.MainLanguageID, window_weeks,
    sum(f.calls) AS calls, sum(f.orders) AS orders, sum(f.earned) AS earned
  FROM ranks r JOIN (FROM results JOIN semester_dim USING (gk_semester)) f
    ON (r.EmployeeID, r.Category, r.MainLanguageID) = (f.EmployeeID, f.Category, f.MainLanguageID)
    AND f.Date >= r.Date + 1 AND f.Date < r.Date + 29
  GROUP BY ALL)
SELECT window_weeks, {ranking.SEGMENT_KEY_SQL} AS gk_semester, RankRegFromCalls, count(*) AS rank_rows,
  CAST(coalesce(sum(calls), 0) AS BIGINT) AS calls, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
  CAST(coalesce(sum(earned), 0) AS DECIMAL(28, 2)) AS SOV,
  100.0 * sum(orders) / nullif(sum(calls), 0) AS OrdersPerCall,
  CAST(sum(earned) AS DOUBLE) / nullif(sum(calls), 0) AS SOVperCall
FROM ranks LEFT JOIN followed USING (Date, EmployeeID, Category, MainLanguageID, window_weeks)
GROUP BY ALL
"""
