"""Weekly conversion ranks of reps within their peer group.

For each snapshot Sunday S, each rep is counted over the trailing window S - 70 .. S, per
semester category and language: quality contacts, orders (all types) and calls, each as a
number of rows. Reps on that Sunday's roster are then placed in volume-weighted quartiles of
orders per contact and orders per call within (S, category, language).

All Sundays are computed in one plan: the facts are scanned once, bucketed by week and fanned
out to the Sundays whose window holds them (``operators.trailing``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reptier import config
from reptier.functions import dates
from reptier.functions.segments import canonical_key
from reptier.operators.tiers import add_weighted_tiers
from reptier.operators.trailing import (BUCKET_COLUMNS, fan_out, trailing_sums, week_buckets,
                                        window_days_span)
from reptier.sources.warehouse import Warehouse, day_of, days_between

RANK_COLUMNS = [
    "EmployeeID", "Date", "gk_semester", "MainLanguageID", "AgeInMonth", "AgeInWeeks",
    "IsBelow2Months", "NumOfCalls", "NumOfContacted", "NumOfReg", "RegFromContacted",
    "RegFromCalls", "RankRegFromContacted", "RankRegFromCalls",
]
KEY = ["EmployeeID", "Category", "MainLanguageID"]
RATIO_TYPE = T.DecimalType(18, 12)
_RATIO_SCALE = 10 ** 12


def _rank_activity(wh: Warehouse, start: dt.date | None, end: dt.date | None,
                   with_revenue: bool = False, with_load_time: bool = False) -> DataFrame:
    """Counted rows of the three rank facts as (EmployeeID, gk_semester, MainLanguageID, day,
    c, r, k[, sov][, LoadedAt]) with 0/1 indicators for contact, order and call, within [start, end]."""
    span = days_between(start, end + dt.timedelta(days=1) if end else None)
    leads = (wh.rep_leads
             .where(span & (F.col("LeadActionID") == config.CONTACT_ACTION_ID))
             .join(wh.lead_status_dim.where(F.col("IsQualityLead") == config.RANK_QUALITY_FLAG),
                   "LeadStatusID", "left_semi")
             .select(F.col("SalePersonID").alias("EmployeeID"), "gk_semester", "MainLanguageID",
                     day_of("Date").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("r"),
                     F.lit(0).alias("k"), F.lit(0).cast("decimal(18,2)").alias("sov"), "LoadedAt"))
    orders = (wh.rep_orders.where(span)
              .select("EmployeeID", "gk_semester", "MainLanguageID", day_of("Date").alias("day"),
                      F.lit(0).alias("c"), F.lit(1).alias("r"), F.lit(0).alias("k"),
                      F.coalesce("ActualStatCRMCourseSOV", F.lit(0).cast("decimal(18,2)"))
                      .alias("sov"), "LoadedAt"))
    calls = (wh.rep_calls.where(span)
             .select("EmployeeID", "gk_semester", "MainLanguageID", day_of("Date").alias("day"),
                     F.lit(0).alias("c"), F.lit(0).alias("r"), F.lit(1).alias("k"),
                     F.lit(0).cast("decimal(18,2)").alias("sov"), "LoadedAt"))
    unused = [c for c, used in (("sov", with_revenue), ("LoadedAt", with_load_time)) if not used]
    return reduce(DataFrame.unionByName, [part.drop(*unused) for part in (leads, orders, calls)])


def counted_rows(wh: Warehouse, start: dt.date | None, end: dt.date | None,
                 with_revenue: bool = False, with_load_time: bool = False) -> DataFrame:
    """Rows the rank job counts, keyed by raw Category: (EmployeeID, MainLanguageID, day,
    Category, c, r, k[, sov][, LoadedAt]). Facts need a semester present in semester_dim."""
    return (_rank_activity(wh, start, end, with_revenue, with_load_time)
            .join(wh.semester_dim, "gk_semester")
            .drop("gk_semester"))


def rank_measures(with_revenue: bool = False) -> dict[str, Column]:
    measures = {"NumOfContacted": F.col("c").cast("bigint"),
                "NumOfReg": F.col("r").cast("bigint"),
                "NumOfCalls": F.col("k").cast("bigint")}
    if with_revenue:
        measures["TrailingSOV"] = F.col("sov").cast("decimal(28,2)")
    return measures


def rank_buckets(rows: DataFrame, with_revenue: bool = False) -> DataFrame:
    """Weekly partial counts of counted rows (see ``operators.trailing.week_buckets``)."""
    return week_buckets(rows, KEY, rank_measures(with_revenue), "day")


def counts_from_buckets(buckets: DataFrame, first: dt.date, last: dt.date,
                        window_days: int = config.WINDOW_DAYS) -> DataFrame:
    """Trailing counts per Sunday from weekly partial counts (NULL categories zeroed)."""
    names = [c for c in ["NumOfContacted", "NumOfReg", "NumOfCalls", "TrailingSOV"]
             if c in buckets.columns]
    regrouped = buckets.groupBy(*KEY, *BUCKET_COLUMNS).agg(*[F.sum(n).alias(n) for n in names])
    return _zero_null_category(fan_out(regrouped, KEY, names, first, last, window_days))


def _zero_null_category(counts: DataFrame) -> DataFrame:
    null_cat = F.col("Category").isNull()
    names = [c for c in counts.columns if c not in ("Date", *KEY)]
    return counts.select(
        "Date", "EmployeeID", "Category", "MainLanguageID",
        *[F.when(null_cat, F.lit(0).cast(counts.schema[m].dataType)).otherwise(F.col(m)).alias(m)
          for m in names])


def trailing_counts(wh: Warehouse, as_of: dt.date = config.AS_OF,
                    backfill_from: dt.date = config.BACKFILL_FROM,
                    window_days: int = config.WINDOW_DAYS, with_revenue: bool = False,
                    sundays: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Trailing row counts per (Sunday, rep, category, language), before roster and ranks.

    A key exists when any of its rows was counted in the window. Facts need a semester in
    semester_dim; a NULL category is kept as its own key with all counts 0, because a NULL
    category can never match the counts it came from.
    """
    first, last = sundays or dates.snapshot_range(as_of, backfill_from)
    lo, hi = window_days_span(first, last, window_days)
    rows = counted_rows(wh, lo, hi, with_revenue)
    counts = trailing_sums(rows, KEY, rank_measures(with_revenue), "day", first, last, window_days)
    return _zero_null_category(counts)


def rep_tenure(wh: Warehouse, as_of: dt.date = config.AS_OF,
               backfill_from: dt.date = config.BACKFILL_FROM) -> DataFrame:
    """Tenure of every rep on every snapshot Sunday (months, weeks, new-hire flag)."""
    first, last = dates.snapshot_range(as_of, backfill_from)
    sundays = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS")))
    return (wh.rep_dim.select("EmployeeID", "StartWorkingDate", sundays.alias("Date"))
            .select("EmployeeID", "Date", *_tenure_columns()))


def _tenure_columns() -> list[Column]:
    start, sunday = F.col("StartWorkingDate"), F.col("Date")
    return [dates.months_crossed(start, sunday).alias("AgeInMonth"),
            dates.weeks_crossed(start, sunday).alias("AgeInWeeks"),
            dates.new_hire_flag(start, sunday).alias("IsBelow2Months")]


def truncated_ratio(num: str, den: str) -> Column:
    """num / den truncated to 12 decimals as decimal(18,12); 0 when den is 0.

    The quotient is taken in integer units of 1e-12 (``div`` truncates), so no intermediate
    rounding can carry a value over a truncation boundary.
    """
    units = F.expr(f"(CAST({num} AS DECIMAL(38,0)) * {_RATIO_SCALE}) DIV CAST({den} AS DECIMAL(38,0))")
    exact = units.cast("decimal(18,0)") * F.lit("0.000000000001").cast("decimal(13,12)")
    return (F.when(F.col(den) == 0, F.lit(0).cast(RATIO_TYPE))
            .otherwise(exact.cast(RATIO_TYPE)))


def rostered_keys(wh: Warehouse, as_of: dt.date = config.AS_OF,
                  backfill_from: dt.date = config.BACKFILL_FROM,
                  window_days: int = config.WINDOW_DAYS, with_revenue: bool = False,
                  sundays: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Trailing counts of reps known to rep_dim and rostered on the Sunday, with tenure and
    the two ratios, keyed by raw Category (the peer-group rows, before ranking)."""
    counts = trailing_counts(wh, as_of, backfill_from, window_days, with_revenue, sundays)
    return rostered_from_counts(wh, counts)


def rostered_from_counts(wh: Warehouse, counts: DataFrame) -> DataFrame:
    """Keep counts of reps in rep_dim and on the Sunday's roster; add tenure and ratios."""
    roster = wh.rep_roster.select("EmployeeID", "Date")
    reps = wh.rep_dim.select("EmployeeID", "StartWorkingDate")
    return (counts
            .join(roster, ["EmployeeID", "Date"], "left_semi")
            .join(reps, "EmployeeID")
            .select("*", *_tenure_columns())
            .drop("StartWorkingDate")
            .withColumn("RegFromContacted", truncated_ratio("NumOfReg", "NumOfContacted"))
            .withColumn("RegFromCalls", truncated_ratio("NumOfReg", "NumOfCalls")))


PEER_GROUP = ["Date", "Category", "MainLanguageID"]
# Reps with ids in a range of this length are summed together where only their ids tell them apart.
REPS_IN_RANGE = 65_536


def rank_rows_by_category(wh: Warehouse, as_of: dt.date = config.AS_OF,
                          backfill_from: dt.date = config.BACKFILL_FROM,
                          window_days: int = config.WINDOW_DAYS, tiers: int = config.TIERS,
                          sundays: tuple[dt.date, dt.date] | None = None, only: str | None = None) -> DataFrame:
    """Ranked rows keyed by raw Category (before the canonical key is applied)."""
    volumes = {name: None for rank, name in (("calls", "contacts"), ("contacted", "calls")) if rank == only}
    return rank_keys(rostered_keys(wh, as_of, backfill_from, window_days, sundays=sundays), tiers, **volumes)


def rank_keys(keys: DataFrame, tiers: int = config.TIERS, contacts: str | None = "NumOfContacted",
              calls: str | None = "NumOfCalls", apart: Sequence[str] = ()) -> DataFrame:
    """Both weighted tiers of rostered keys within their peer groups, by the volumes in the columns
    ``contacts`` and ``calls``. Rows that differ in a column of ``apart`` are no peers. Without one of
    the volumes, its rank is not added."""
    volumes = {"Contacted": contacts, "Calls": calls}
    return add_weighted_tiers(keys, [*PEER_GROUP, *apart], [
        _tier(f"RankRegFrom{name}", volume, f"RegFrom{name}", "NumOfReg", 0.01) for name, volume in volumes.items() if volume], tiers)


def _tier(out: str, weight: str, score: str, tie: str, step: float) -> tuple:
    """A tier by ``score``, then ``tie``, then rep, for peer groups of any size: reps are summed in
    ranges of ``step`` of the score. The many whose score is 0 for want of orders are in the order of
    their ids, and so are cut into ranges of ids."""
    none = F.when((F.col(score) == 0) & (F.col(tie) == 0), F.floor(F.col("EmployeeID") / REPS_IN_RANGE)) \
        .when((F.col(score) == 0) & (F.col(tie) < 0), -(1 << 62)).otherwise(1 << 62)
    ranges = F.struct(F.floor(F.col(score) / step).alias("score"), none.cast("bigint").alias("reps"))
    return out, weight, [score, tie, "EmployeeID"], ranges


def rank_history(wh: Warehouse, as_of: dt.date = config.AS_OF,
                 backfill_from: dt.date = config.BACKFILL_FROM,
                 window_days: int = config.WINDOW_DAYS, tiers: int = config.TIERS,
                 segment_keys: dict[str, int] | None = None,
                 sundays: tuple[dt.date, dt.date] | None = None, only: str | None = None) -> DataFrame:
    """The rank table: one row per snapshot Sunday, rostered rep, category and language.

    The category is stored as its canonical segment key; every other category becomes -1,
    so two unmapped categories of one rep and language give two rows with key -1. For jobs that read
    one rank, ``only`` 'calls' or 'contacted' leaves the other NULL: each rank sorts all rows.
    """
    ranked = rank_rows_by_category(wh, as_of, backfill_from, window_days, tiers, sundays, only)
    return to_rank_table(ranked, segment_keys)


def to_rank_table(ranked: DataFrame, segment_keys: dict[str, int] | None = None) -> DataFrame:
    """Map the category to its canonical key and keep the rank table columns."""
    absent = {c: F.lit(None).cast("int") for c in ("RankRegFromContacted", "RankRegFromCalls") if c not in ranked.columns}
    return ranked.withColumns({"gk_semester": canonical_key("Category", segment_keys), **absent}) \
        .select(*RANK_COLUMNS)


# DuckDB statement of the rank job at default parameters, written the direct way (one range
# join per fact, a key spine with left joins, fractional positions); tests compare the Spark
# plan against it.
SNAPSHOT_SUNDAYS_SQL = """
SELECT CAST(s AS DATE) AS S
FROM range(TIMESTAMP '2023-12-31', TIMESTAMP '2025-06-30', INTERVAL 7 DAY) t(s)
"""


def trailing_counts_sql(days: int = 70, known: str = "TRUE") -> str:
    """Counted rows per Sunday S, rep, category and language over the days S - ``days`` to S, of the
    rows for which ``known`` holds."""
    return f"""
WITH activity AS (
  SELECT Date, LoadedAt, EmployeeID, gk_semester, MainLanguageID, 'call' AS kind FROM rep_calls
  UNION ALL
  SELECT Date, LoadedAt, EmployeeID, gk_semester, MainLanguageID, 'order' FROM rep_orders
  UNION ALL
  SELECT Date, LoadedAt, SalePersonID, gk_semester, MainLanguageID, 'contact' FROM rep_leads
  WHERE LeadActionID = 3
    AND LeadStatusID IN (SELECT LeadStatusID FROM lead_status_dim WHERE IsQualityLead = 'Quality Lead'))
-- Activity without a category has a row, but counts for nothing.
SELECT S AS Date, EmployeeID, Category, MainLanguageID,
  count(*) FILTER (kind = 'contact' AND Category IS NOT NULL) AS NumOfContacted,
  count(*) FILTER (kind = 'order' AND Category IS NOT NULL) AS NumOfReg,
  count(*) FILTER (kind = 'call' AND Category IS NOT NULL) AS NumOfCalls
FROM activity JOIN semester_dim USING (gk_semester)
JOIN ({SNAPSHOT_SUNDAYS_SQL}) ON Date >= S - {days} AND Date < S + 1 AND {known}
GROUP BY ALL
"""


TRAILING_COUNTS_SQL = trailing_counts_sql()

REP_TENURE_SQL = f"""
WITH sundays AS ({SNAPSHOT_SUNDAYS_SQL})
SELECT r.EmployeeID, s.S AS Date,
  CAST(12 * (year(s.S) - year(r.StartWorkingDate)) + month(s.S) - month(r.StartWorkingDate) AS INTEGER) AS AgeInMonth,
  CAST((s.S - (r.StartWorkingDate - CAST(dayofweek(r.StartWorkingDate) AS INTEGER))) // 7 AS INTEGER) AS AgeInWeeks,
  CAST(CASE WHEN s.S - r.StartWorkingDate <= 60 THEN 1 ELSE 0 END AS INTEGER) AS IsBelow2Months
FROM rep_dim r CROSS JOIN sundays s
"""


def _ratio_sql(volume: str) -> str:
    """Orders per ``volume`` with twelve decimals, cut off; 0 without volume."""
    whole = f"CAST(coalesce((CAST(NumOfReg AS HUGEINT) * 1000000000000) // nullif({volume}, 0), 0) AS DECIMAL(18, 0))"
    return f"CAST({whole} * CAST(0.000000000001 AS DECIMAL(13, 12)) AS DECIMAL(18, 12))"


def _tier_sql(volume: str, score: str, tie: str = "NumOfReg") -> str:
    """The quarter of the peers' volume in which the middle of a rep's own volume lies."""
    peers = "PARTITION BY Date, Category, MainLanguageID"
    reached = f"sum({volume}) OVER ({peers} ORDER BY {score}, {tie}, EmployeeID ROWS UNBOUNDED PRECEDING)"
    total = f"sum({volume}) OVER ({peers})"
    quarter = f"(2 * (2 * {reached} - {volume}) + {total} - 1) // nullif({total}, 0)"
    return f"CAST(CASE WHEN {volume} = 0 THEN -1 ELSE greatest({quarter}, 1) END AS INTEGER)"


def ranked_sql(counts: str) -> str:
    """The rostered reps of ``counts`` with both ranks, by category."""
    return f"""
SELECT *, {_tier_sql("NumOfContacted", "RegFromContacted")} AS RankRegFromContacted,
  {_tier_sql("NumOfCalls", "RegFromCalls")} AS RankRegFromCalls
FROM (
  SELECT *, {_ratio_sql("NumOfContacted")} AS RegFromContacted, {_ratio_sql("NumOfCalls")} AS RegFromCalls
  FROM ({counts}) JOIN ({REP_TENURE_SQL}) USING (EmployeeID, Date)
  WHERE (EmployeeID, Date) IN (SELECT (EmployeeID, Date) FROM rep_roster))
"""


RANKED_BY_CATEGORY_SQL = ranked_sql(TRAILING_COUNTS_SQL)

SEGMENT_KEY_SQL = """CAST(CASE Category WHEN 'Biblical Related' THEN 330 WHEN 'Hebrew Related' THEN 327
  WHEN 'Langaroo' THEN 1044 WHEN 'Popular Languages' THEN 2083 WHEN 'Coding' THEN 652 ELSE -1 END AS BIGINT)"""

RANK_HISTORY_SQL = f"""
SELECT EmployeeID, Date, {SEGMENT_KEY_SQL} AS gk_semester,
  MainLanguageID, AgeInMonth, AgeInWeeks, IsBelow2Months, NumOfCalls, NumOfContacted,
  NumOfReg, RegFromContacted, RegFromCalls, RankRegFromContacted, RankRegFromCalls
FROM ({RANKED_BY_CATEGORY_SQL}) ranked
"""


# --- jobs on the rank rows ----------------------------------------------------------------

def peer_group_sizes(wh: Warehouse, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Size and total volume of every peer group (raw Category; NULL is its own group)."""
    ranked = rank_rows_by_category(wh, as_of)
    return ranked.groupBy(*PEER_GROUP).agg(
        F.count(F.lit(1)).alias("reps"), F.sum("NumOfCalls").alias("total_calls"),
        F.sum("NumOfContacted").alias("total_contacted"),
        F.count_if(F.col("RankRegFromCalls") != -1).alias("calls_ranked"),
        F.count_if(F.col("RankRegFromContacted") != -1).alias("contacted_ranked"))


def rank_distribution(ranks: DataFrame) -> DataFrame:
    """Rank rows and their volume per Sunday, rank type and rank."""
    long = ranks.select("Date", F.expr(
        "stack(2, 'calls', RankRegFromCalls, NumOfCalls, "
        "'contacted', RankRegFromContacted, NumOfContacted) AS (rank_type, rank, volume)"))
    return long.groupBy("Date", "rank_type", "rank").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("volume").cast("bigint").alias("volume"))


def rank_min_volume(wh: Warehouse, min_contacts: int = 20, min_calls: int = 100,
                    as_of: dt.date = config.AS_OF, tiers: int = config.TIERS) -> DataFrame:
    """Ranks in which reps below a minimum trailing volume are unranked and weigh nothing."""
    keys = rostered_keys(wh, as_of)
    eligible = (F.col("NumOfContacted") >= min_contacts) & (F.col("NumOfCalls") >= min_calls)
    weighted = keys.select("*", F.when(eligible, F.col("NumOfContacted")).otherwise(F.lit(0))
                           .cast("bigint").alias("_wc"),
                           F.when(eligible, F.col("NumOfCalls")).otherwise(F.lit(0))
                           .cast("bigint").alias("_wk"))
    ranked = rank_keys(weighted, tiers, "_wc", "_wk")
    return ranked.select("EmployeeID", "Date", canonical_key("Category").alias("gk_semester"),
                         "MainLanguageID", "RankRegFromContacted", "RankRegFromCalls")


def rank_by_revenue(wh: Warehouse, as_of: dt.date = config.AS_OF,
                    tiers: int = config.TIERS, score: Column | None = None) -> DataFrame:
    """Calls-weighted quartiles of trailing revenue per call (all order types, reversals
    included) instead of orders per call.

    ``score`` replaces revenue per call by the caller's own expression over the trailing
    counts (e.g. a blend of revenue and orders per call); ties still fall to TrailingSOV
    and EmployeeID.
    """
    keys = rostered_keys(wh, as_of, with_revenue=True)
    per_call = F.when(F.col("NumOfCalls") == 0, F.lit(0.0)) \
        .otherwise(F.col("TrailingSOV").cast("double") / F.col("NumOfCalls"))
    scored = keys.select("*", (per_call if score is None else score.cast("double"))
                         .alias("SOVPerCall"))
    ranked = add_weighted_tiers(
        scored, PEER_GROUP, [_tier("RankSOVFromCalls", "NumOfCalls", "SOVPerCall", "TrailingSOV", 0.1)], tiers)
    return ranked.select("EmployeeID", "Date", canonical_key("Category").alias("gk_semester"),
                         "MainLanguageID", "TrailingSOV", "SOVPerCall", "RankSOVFromCalls")


def rank_listing(wh: Warehouse, sunday: dt.date = dt.date(2025, 6, 29)) -> DataFrame:
    """The rank rows of one Sunday in inspection order, none for a day without a snapshot. Only
    that Sunday's window is read."""
    first, last = dates.snapshot_range(config.AS_OF)
    asked = dates.sunday_on_or_before(sunday)
    return (rank_history(wh, sundays=(asked, asked))
            .where((F.col("Date") == F.lit(sunday)) & F.lit(first <= sunday <= last))
            .orderBy("gk_semester", "MainLanguageID", "RankRegFromCalls", "EmployeeID"))


def rank_transitions(ranks: DataFrame) -> DataFrame:
    """Moves between calls ranks from one Sunday to the next, per segment key.

    Only keys with exactly one row on both Sundays are paired (duplicated unmapped keys are
    ambiguous and left out).
    """
    key = ["EmployeeID", "gk_semester", "MainLanguageID"]
    single = (ranks.groupBy(*key, "Date")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("RankRegFromCalls").alias("_rank"))
              .where(F.col("_n") == 1).drop("_n"))
    prev = single.select(*key, F.date_add("Date", 7).alias("Date"), F.col("_rank").alias("from_rank"))
    return (single.join(prev, [*key, "Date"])
            .groupBy("Date", "gk_semester", "from_rank", F.col("_rank").alias("to_rank"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def new_hire_ranks(ranks: DataFrame) -> DataFrame:
    """Calls rank distribution of new hires against tenured reps per Sunday."""
    return ranks.groupBy("Date", "IsBelow2Months", "RankRegFromCalls").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("NumOfCalls").alias("calls"))


def rep_rank_timeline(ranks: DataFrame, employee_id: int = 1001) -> DataFrame:
    """One rep's weekly ranks with the trailing counts behind them.

    The filter runs after ranking: a rep's rank depends on the whole peer group.
    """
    return (ranks.where(F.col("EmployeeID") == employee_id)
            .select("Date", "gk_semester", "MainLanguageID", "NumOfCalls", "NumOfContacted",
                    "NumOfReg", "RankRegFromCalls", "RankRegFromContacted")
            .orderBy("Date", "gk_semester", "MainLanguageID"))


PEER_GROUP_SIZES_SQL = f"""
SELECT Date, Category, MainLanguageID, count(*) AS reps,
  CAST(sum(NumOfCalls) AS BIGINT) AS total_calls,
  CAST(sum(NumOfContacted) AS BIGINT) AS total_contacted,
  count(*) FILTER (WHERE RankRegFromCalls <> -1) AS calls_ranked,
  count(*) FILTER (WHERE RankRegFromContacted <> -1) AS contacted_ranked
FROM ({RANKED_BY_CATEGORY_SQL}) r GROUP BY ALL
"""

RANK_DISTRIBUTION_SQL = f"""
WITH r AS ({RANK_HISTORY_SQL})
SELECT Date, rank_type, rank, count(*) AS rows, CAST(sum(volume) AS BIGINT) AS volume FROM (
  SELECT Date, 'calls' AS rank_type, RankRegFromCalls AS rank, NumOfCalls AS volume FROM r
  UNION ALL
  SELECT Date, 'contacted', RankRegFromContacted, NumOfContacted FROM r) t
GROUP BY ALL
"""

RANK_LISTING_SQL = f"""
SELECT * FROM ({RANK_HISTORY_SQL}) r WHERE Date = DATE '2025-06-29'
ORDER BY gk_semester, MainLanguageID, RankRegFromCalls, EmployeeID
"""

RANK_TRANSITIONS_SQL = f"""
WITH r AS ({RANK_HISTORY_SQL}),
single AS (
  SELECT EmployeeID, gk_semester, MainLanguageID, Date, min(RankRegFromCalls) AS rank
  FROM r GROUP BY ALL HAVING count(*) = 1)
SELECT cur.Date, cur.gk_semester, prev.rank AS from_rank, cur.rank AS to_rank, count(*) AS pairs
FROM single cur JOIN single prev ON prev.EmployeeID = cur.EmployeeID
  AND prev.gk_semester = cur.gk_semester AND prev.MainLanguageID = cur.MainLanguageID
  AND prev.Date = cur.Date - 7
GROUP BY ALL
"""

NEW_HIRE_RANKS_SQL = f"""
SELECT Date, IsBelow2Months, RankRegFromCalls, count(*) AS rows,
  CAST(sum(NumOfCalls) AS BIGINT) AS calls
FROM ({RANK_HISTORY_SQL}) r GROUP BY ALL
"""

REP_RANK_TIMELINE_SQL = f"""
SELECT Date, gk_semester, MainLanguageID, NumOfCalls, NumOfContacted, NumOfReg,
  RankRegFromCalls, RankRegFromContacted
FROM ({RANK_HISTORY_SQL}) r WHERE EmployeeID = 1001
ORDER BY Date, gk_semester, MainLanguageID
"""

RANK_MIN_VOLUME_SQL = f"""
-- A rep below either minimum weighs nothing.
SELECT EmployeeID, Date, {SEGMENT_KEY_SQL} AS gk_semester, MainLanguageID,
  {_tier_sql("Contacts", "RegFromContacted")} AS RankRegFromContacted, {_tier_sql("Calls", "RegFromCalls")} AS RankRegFromCalls
FROM (
  SELECT * EXCLUDE (RankRegFromContacted, RankRegFromCalls), NumOfContacted * enough AS Contacts, NumOfCalls * enough AS Calls
  FROM (SELECT *, least(NumOfContacted // 20, NumOfCalls // 100, 1) AS enough FROM ({RANKED_BY_CATEGORY_SQL})))
"""

RANK_BY_REVENUE_SQL = f"""
WITH revenue AS (
  SELECT S AS Date, EmployeeID, Category, MainLanguageID, sum(ActualStatCRMCourseSOV) AS earned
  FROM rep_orders o JOIN semester_dim USING (gk_semester)
  JOIN ({SNAPSHOT_SUNDAYS_SQL}) ON o.Date >= S - 70 AND o.Date < S + 1
  GROUP BY ALL)
SELECT EmployeeID, Date, {SEGMENT_KEY_SQL} AS gk_semester, MainLanguageID, TrailingSOV, SOVPerCall,
  {_tier_sql("NumOfCalls", "SOVPerCall", "TrailingSOV")} AS RankSOVFromCalls
FROM (
  SELECT *, CAST(coalesce(earned, 0) AS DECIMAL(28, 2)) AS TrailingSOV,
    coalesce(CAST(TrailingSOV AS DOUBLE) / nullif(NumOfCalls, 0), 0) AS SOVPerCall
  -- Revenue without a category finds no rank row.
  FROM ({RANKED_BY_CATEGORY_SQL}) LEFT JOIN revenue USING (Date, EmployeeID, Category, MainLanguageID))
"""


def snapshot_coverage(wh: Warehouse, as_of: dt.date = config.AS_OF,
                      backfill_from: dt.date = config.BACKFILL_FROM,
                      window_days: int = config.WINDOW_DAYS) -> DataFrame:
    """Every snapshot Sunday with its window bounds, the reps rostered on it and the rows of
    calls, leads and orders its trailing window holds (copies counted, no other filter)."""
    first, last = dates.snapshot_range(as_of, backfill_from)
    lo, hi = window_days_span(first, last, window_days)
    span = days_between(lo, hi + dt.timedelta(days=1))
    rows = reduce(DataFrame.unionByName, [
        wh.table(name).where(span).select(
            day_of("Date").alias("day"),
            *[F.lit(1 if name == n else 0).alias(col) for n, col in
              (("rep_calls", "c"), ("rep_leads", "l"), ("rep_orders", "o"))])
        for name in ("rep_calls", "rep_leads", "rep_orders")])
    windows = trailing_sums(rows, [], {"call_rows": F.col("c").cast("bigint"),
                                       "lead_rows": F.col("l").cast("bigint"),
                                       "order_rows": F.col("o").cast("bigint")},
                            "day", first, last, window_days)
    rostered = (wh.rep_roster.where(F.col("Date").between(F.lit(first), F.lit(last)))
                .groupBy("Date").agg(F.count_distinct("EmployeeID").alias("rostered_reps")))
    calendar = dates.snapshot_calendar(wh.spark, as_of, backfill_from)
    return (calendar.join(rostered, "Date", "left").join(windows, "Date", "left")
            .select("Date", "window_from", "window_to",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("rostered_reps", "call_rows", "lead_rows", "order_rows")]))


SNAPSHOT_COVERAGE_SQL = f"""
WITH sundays AS ({SNAPSHOT_SUNDAYS_SQL}),
facts AS (
  SELECT CAST(Date AS DATE) AS day, 1 AS c, 0 AS l, 0 AS o FROM rep_calls
  UNION ALL SELECT CAST(Date AS DATE), 0, 1, 0 FROM rep_leads
  UNION ALL SELECT CAST(Date AS DATE), 0, 0, 1 FROM rep_orders)
SELECT s.S AS Date, CAST(s.S - 70 AS DATE) AS window_from, s.S AS window_to,
  (SELECT count(DISTINCT r.EmployeeID) FROM rep_roster r WHERE r.Date = s.S) AS rostered_reps,
  CAST(coalesce(sum(f.c), 0) AS BIGINT) AS call_rows,
  CAST(coalesce(sum(f.l), 0) AS BIGINT) AS lead_rows,
  CAST(coalesce(sum(f.o), 0) AS BIGINT) AS order_rows
FROM sundays s LEFT JOIN facts f ON f.day BETWEEN s.S - 70 AND s.S
GROUP BY s.S
"""


def ranks_from_counted(wh: Warehouse, counted: DataFrame, first: dt.date, last: dt.date,
                       window_days: int = config.WINDOW_DAYS, tiers: int = config.TIERS,
                       segment_keys: dict[str, int] | None = None) -> DataFrame:
    """The rank table from counted rows (EmployeeID, Category, MainLanguageID, day, c, r, k),
    which may already be summed per day."""
    counts = _zero_null_category(
        trailing_sums(counted, KEY, rank_measures(), "day", first, last, window_days))
    ranked = rank_keys(rostered_from_counts(wh, counts), tiers)
    return to_rank_table(ranked, segment_keys)


def rank_stability(ranks: DataFrame) -> DataFrame:
    """Per Sunday and segment key: of the reps ranked (R1-R4) on both that Sunday and the one
    before, how many moved at most one tier. Steady ranks are a precondition for routing
    calls by them. Keys with more than one row on a Sunday are left out, as in
    :func:`rank_transitions`."""
    moves = rank_transitions(ranks).where(F.col("from_rank").between(1, 4)
                                          & F.col("to_rank").between(1, 4))
    steady = F.abs(F.col("to_rank") - F.col("from_rank")) <= 1
    return (moves.groupBy("Date", "gk_semester")
            .agg(F.sum("pairs").alias("ranked_pairs"),
                 F.coalesce(F.sum(F.when(steady, F.col("pairs"))), F.lit(0)).cast("bigint")
                 .alias("steady_pairs"))
            .select("*", (F.lit(100.0) * F.col("steady_pairs") / F.col("ranked_pairs"))
                    .alias("steady_pct")))


RANK_STABILITY_SQL = f"""
WITH t AS ({RANK_TRANSITIONS_SQL})
SELECT Date, gk_semester, CAST(sum(pairs) AS BIGINT) AS ranked_pairs,
  CAST(coalesce(sum(pairs) FILTER (WHERE abs(to_rank - from_rank) <= 1), 0) AS BIGINT) AS steady_pairs,
  100.0 * coalesce(sum(pairs) FILTER (WHERE abs(to_rank - from_rank) <= 1), 0) / sum(pairs) AS steady_pct
FROM t WHERE from_rank BETWEEN 1 AND 4 AND to_rank BETWEEN 1 AND 4
GROUP BY ALL
"""
