"""Published reports built on the KPI table.

``kpi_labelled`` prepares KPI rows for publishing (segment required, pseudonymous reps, rank
labels); every rollup below starts from it. Rollups are plain ``groupBy`` aggregates, which
combine map-side before the shuffle, and shares are windows over the already-aggregated
cells (a handful of rows per segment).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reptier import config
from reptier.functions.dates import iso_day, month_label
from reptier.functions.labels import confidence, pseudonym, rank_label
from reptier.functions.rates import lift, ratio, share

LABELLED_COLUMNS = [
    "Date", "Month", "RankDate", "SemesterCategory", "LanguageName", "EmployeeID", "Rep",
    "Contacted", "Acquisitions", "Orders", "ActualStatCRMCourseSOV", "StatSOVCRM",
    "UpsalesAmount", "Calls", "RankRegFromContacted", "RankRegFromCalls", "RankCalls",
    "RankCont",
]
RANK_LABELS = ["R1", "R2", "R3", "R4"]


def kpi_labelled(kpi: DataFrame, salt: str = "", length: int = 6) -> DataFrame:
    """KPI rows with a segment, a pseudonym instead of the name, rank labels and the month."""
    return (kpi.where(F.col("SemesterCategory").isNotNull())
            .select("*", month_label("Date").alias("Month"),
                    pseudonym("EmployeeID", salt, length).alias("Rep"),
                    rank_label("RankRegFromCalls").alias("RankCalls"),
                    rank_label("RankRegFromContacted").alias("RankCont"))
            .select(*LABELLED_COLUMNS))


def _money(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def _activity_sums(sov_col: str = "StatSOVCRM") -> list[Column]:
    return [F.sum("Contacted").alias("Contacted"), F.sum("Calls").alias("Calls"),
            F.sum("Orders").alias("Orders"), F.sum("Acquisitions").alias("Acquisitions"),
            _money(sov_col).alias("SOV"), _money("UpsalesAmount").alias("Upsales")]


def report_totals(labelled: DataFrame) -> DataFrame:
    """One row of grand totals over all labelled rows, ranked or not."""
    return labelled.agg(
        F.sum("Calls").alias("Calls"), F.sum("Contacted").alias("Contacted"),
        F.sum("Orders").alias("Orders"), F.sum("Acquisitions").alias("Acquisitions"),
        _money("StatSOVCRM").alias("SOV"), _money("UpsalesAmount").alias("Upsales"),
        F.count_distinct("EmployeeID").alias("UniqueReps"),
        iso_day(F.min("Date")).alias("DateMin"), iso_day(F.max("Date")).alias("DateMax"))


def segment_totals(labelled: DataFrame) -> DataFrame:
    """Activity totals and number of reps per segment (exact text)."""
    return labelled.groupBy("SemesterCategory").agg(
        *_activity_sums(), F.count_distinct("EmployeeID").alias("UniqueEmp"))


def add_rates(df: DataFrame) -> DataFrame:
    """Efficiency rates of an aggregated cell; NULL on a zero denominator."""
    return df.select(
        "*",
        ratio("SOV", "Calls").alias("SOVperCall"),
        ratio("Orders", "Calls", 100.0).alias("OrdersPerCall"),
        ratio("SOV", "Contacted").alias("SOVperContact"),
        ratio("Orders", "Contacted", 100.0).alias("OrdersPerContact"),
        ratio("Acquisitions", "Calls", 100.0).alias("AcqPerCall"),
        ratio("Acquisitions", "Contacted", 100.0).alias("AcqPerContact"))


def segment_rank_cells(labelled: DataFrame, rank_type: str = "calls") -> DataFrame:
    """Totals, shares within segment and rates per segment and rank R1..R4.

    ``rank_type`` 'calls' uses RankRegFromCalls (label column RankCalls), 'contacted' uses
    RankRegFromContacted (label column RankCont).
    """
    raw, label = _rank_columns(rank_type)
    cells = (labelled.where(F.col(raw).between(1, 4))
             .groupBy("SemesterCategory", label)
             .agg(*_activity_sums(), F.count_distinct("EmployeeID").alias("UniqueEmp")))
    shares = [share(src, "SemesterCategory").alias(out) for src, out in
              [("Calls", "CallShare"), ("Contacted", "ContactShare"), ("Orders", "OrderShare"),
               ("SOV", "SOVShare"), ("Acquisitions", "AcqShare")]]
    return add_rates(cells.select(
        "SemesterCategory", label, "Contacted", "Calls", "Orders", "Acquisitions", "SOV",
        "Upsales", "UniqueEmp", *shares))


def _rank_columns(rank_type: str) -> tuple[str, str]:
    if rank_type == "calls":
        return "RankRegFromCalls", "RankCalls"
    if rank_type == "contacted":
        return "RankRegFromContacted", "RankCont"
    raise ValueError(f"rank_type must be 'calls' or 'contacted', not {rank_type!r}")


def segment_baselines(labelled: DataFrame, by_language: bool = False) -> DataFrame:
    """Baseline SOV per call and orders per 100 calls per segment, over calls-ranked rows; with
    ``by_language`` per segment and language, without rows that name none."""
    keys = ["SemesterCategory", "LanguageName"] if by_language else ["SemesterCategory"]
    ranked = labelled.where(F.col("RankRegFromCalls").between(1, 4))
    return ((ranked.where(F.col("LanguageName").isNotNull()) if by_language else ranked)
            .groupBy(*keys)
            .agg(_money("StatSOVCRM").alias("_sov"), F.sum("Calls").alias("_calls"),
                 F.sum("Orders").alias("_orders"))
            .select(*keys, ratio("_sov", "_calls").alias("BaselineSOVperCall"),
                    ratio("_orders", "_calls", 100.0).alias("BaselineOrdersPerCall")))


SCORECARD_ROUNDED = ["SOV", "AvgRankCalls", "AvgRankCont", "SOVperCall", "SOVperContact",
                     "OrdersPerCall", "OrdersPerContact", "AcqPerCall", "BaselineSOVperCall",
                     "BaselineOrdersPerCall", "LiftSOVperCall", "LiftOrdersPerCall"]
SCORECARD_COLUMNS = ["SemesterCategory", "Rep", "Contacted", "Calls", "Orders", "Acquisitions",
                     "SOV", "AvgRankCalls", "AvgRankCont", "SOVperCall", "SOVperContact",
                     "OrdersPerCall", "OrdersPerContact", "AcqPerCall", "Confidence",
                     "BaselineSOVperCall", "BaselineOrdersPerCall", "LiftSOVperCall",
                     "LiftOrdersPerCall"]


def rep_scorecard(labelled: DataFrame, keep_ids: bool = False, digits: int | None = 3
                  ) -> DataFrame:
    """Per segment and rep: totals, mean ranks, rates, confidence and lift over the baseline.

    Published under the pseudonym only; ``keep_ids`` adds EmployeeID for internal joins.
    Rates, means and lifts are rounded half to even to ``digits`` places after the lift is
    taken from unrounded values.
    """
    ranked = F.col("RankRegFromCalls").between(1, 4)
    reps = (labelled.groupBy("SemesterCategory", "EmployeeID")
            .agg(F.min("Rep").alias("Rep"), F.sum("Contacted").alias("Contacted"),
                 F.sum("Calls").alias("Calls"), F.sum("Orders").alias("Orders"),
                 F.sum("Acquisitions").alias("Acquisitions"), _money("StatSOVCRM").alias("SOV"),
                 F.avg("RankRegFromCalls").alias("AvgRankCalls"),
                 F.avg("RankRegFromContacted").alias("AvgRankCont"),
                 # The calls-ranked part of each rep's activity, for the segment baseline.
                 F.sum(F.when(ranked, F.col("StatSOVCRM"))).alias("_b_sov"),
                 F.sum(F.when(ranked, F.col("Calls"))).alias("_b_calls"),
                 F.sum(F.when(ranked, F.col("Orders"))).alias("_b_orders")))
    baselines = (reps.groupBy("SemesterCategory")
                 .agg(F.coalesce(F.sum("_b_sov"), F.lit(0)).cast("double").alias("_sov"),
                      F.sum("_b_calls").alias("_calls"), F.sum("_b_orders").alias("_orders"))
                 .where(F.col("_calls").isNotNull())
                 .select("SemesterCategory",
                         ratio("_sov", "_calls").alias("BaselineSOVperCall"),
                         ratio("_orders", "_calls", 100.0).alias("BaselineOrdersPerCall")))
    scored = (reps.select(
        "*",
        ratio("SOV", "Calls").alias("SOVperCall"),
        ratio("SOV", "Contacted").alias("SOVperContact"),
        ratio("Orders", "Calls", 100.0).alias("OrdersPerCall"),
        ratio("Orders", "Contacted", 100.0).alias("OrdersPerContact"),
        ratio("Acquisitions", "Calls", 100.0).alias("AcqPerCall"),
        confidence("Calls", "Contacted").alias("Confidence"))
        .join(baselines, "SemesterCategory", "left")
        .withColumn("LiftSOVperCall", lift("SOVperCall", "BaselineSOVperCall"))
        .withColumn("LiftOrdersPerCall", lift("OrdersPerCall", "BaselineOrdersPerCall")))
    if digits is not None:
        for c in SCORECARD_ROUNDED:
            scored = scored.withColumn(c, F.bround(c, digits))
    return scored.select(*SCORECARD_COLUMNS, *(["EmployeeID"] if keep_ids else []))


MONTHLY_MEASURES = ["Calls", "Contacted", "Orders", "Acquisitions", "SOV", "Upsales"]


def monthly_facts(labelled: DataFrame, by_language: bool = False,
                  segments: Sequence[str] | None = None,
                  languages: Sequence[str] | None = None,
                  revenue_col: str = "ActualStatCRMCourseSOV", also: Sequence[Column] = ()) -> DataFrame:
    """Monthly rollup by segment[, language], pseudonym and both rank labels.

    Reps sharing a pseudonym are merged, as a published rollup would merge them. SOV is the
    actual revenue by default (``revenue_col`` picks the other definition, StatSOVCRM).
    ``segments``/``languages`` restrict to a scope (exact names). ``also`` adds further aggregates.
    """
    rows = labelled
    keys = ["Month", "SemesterCategory"]
    if by_language or languages is not None:
        rows = rows.where(F.col("LanguageName").isNotNull())
        keys.append("LanguageName")
    if segments is not None:
        rows = rows.where(F.col("SemesterCategory").isin(list(segments)))
    if languages is not None:
        rows = rows.where(F.col("LanguageName").isin(list(languages)))
    keys += ["Rep", "RankCalls", "RankCont"]
    return rows.groupBy(*keys).agg(
        F.sum("Calls").alias("Calls"), F.sum("Contacted").alias("Contacted"),
        F.sum("Orders").alias("Orders"), F.sum("Acquisitions").alias("Acquisitions"),
        F.round(_money(revenue_col), 2).alias("SOV"),
        F.round(_money("UpsalesAmount"), 2).alias("Upsales"), *also)


def export_metadata(labelled: DataFrame, facts: DataFrame,
                    generated_at: dt.datetime) -> DataFrame:
    """The metadata record of the monthly export (one row, one aggregate).

    ``facts`` is the monthly rollup being exported; the sorted lists are its distinct months,
    segments and languages (bounded by the calendar and the dimensions). The date range comes
    from the labelled rows, for facts by language from those with a language. ``generated_at``
    is a UTC time unless it names another zone.
    """
    by_language = "LanguageName" in facts.columns
    lists = ({"Months": "Month", "Schools": "SemesterCategory", "Languages": "LanguageName"} if by_language
             else {"Months": "Month", "Segments": "SemesterCategory"})
    if generated_at.tzinfo is None:
        generated_at = generated_at.replace(tzinfo=dt.timezone.utc)
    days = (labelled.where(F.col("LanguageName").isNotNull() if by_language else F.lit(True))
            .select(F.col("Date"), *[F.lit(None).cast("string").alias(c) for c in lists.values()],
                    F.lit(0).alias("_fact")))
    values = facts.select(F.lit(None).cast("date").alias("Date"), *lists.values(), F.lit(1).alias("_fact"))
    return (days.unionByName(values)
            .agg(iso_day(F.min("Date")).alias("DateMin"), iso_day(F.max("Date")).alias("DateMax"),
                 *[F.sort_array(F.collect_set(c)).alias(name) for name, c in lists.items()],
                 F.sum("_fact").cast("bigint").alias("TotalRows"))
            .select("DateMin", "DateMax", *lists,
                    F.lit(generated_at.isoformat()).cast("timestamp").alias("GeneratedAt"), "TotalRows"))


def pseudonym_map(reps: DataFrame, salt: str = "", length: int = 6) -> DataFrame:
    """The pseudonym of every rep."""
    return reps.select("EmployeeID", pseudonym("EmployeeID", salt, length).alias("Rep"))


def pseudonym_collisions(reps: DataFrame, salt: str = "", length: int = 6) -> DataFrame:
    """Pseudonyms held by two or more distinct rep ids, with those ids in ascending order."""
    return (pseudonym_map(reps, salt, length)
            .groupBy("Rep")
            .agg(F.count_distinct("EmployeeID").alias("reps"),
                 F.sort_array(F.collect_set("EmployeeID")).alias("ids"))
            .where(F.col("reps") >= 2))


def segment_language_rank_calls(labelled: DataFrame) -> DataFrame:
    """Segment x language x calls-rank cells with shares within (segment, language)."""
    cells = (labelled.where(F.col("RankRegFromCalls").between(1, 4)
                            & F.col("LanguageName").isNotNull())
             .groupBy("SemesterCategory", "LanguageName", "RankCalls")
             .agg(F.sum("Calls").alias("Calls"), F.sum("Contacted").alias("Contacted"),
                  F.sum("Orders").alias("Orders"), F.sum("Acquisitions").alias("Acquisitions"),
                  _money("StatSOVCRM").alias("SOV")))
    return cells.select(
        "*", share("Calls", "SemesterCategory", "LanguageName").alias("CallShare"),
        share("SOV", "SemesterCategory", "LanguageName").alias("SOVShare"),
        ratio("SOV", "Calls").alias("SOVperCall"),
        ratio("Orders", "Calls", 100.0).alias("OrdersPerCall"))


def segment_language_totals(labelled: DataFrame) -> DataFrame:
    """Totals, rep counts, call share within segment and SOV per call per segment/language."""
    cells = (labelled.where(F.col("LanguageName").isNotNull())
             .groupBy("SemesterCategory", "LanguageName")
             .agg(F.sum("Calls").alias("Calls"), F.sum("Contacted").alias("Contacted"),
                  F.sum("Orders").alias("Orders"), F.sum("Acquisitions").alias("Acquisitions"),
                  _money("ActualStatCRMCourseSOV").alias("SOV"),
                  F.count_distinct("EmployeeID").alias("reps")))
    return cells.select("*", share("Calls", "SemesterCategory").alias("CallShare"),
                        ratio("SOV", "Calls").alias("SOVperCall"))


def live_scope_share(labelled: DataFrame, segments: Sequence[str] = config.LIVE_SEGMENTS,
                     languages: Sequence[str] = config.LIVE_LANGUAGES) -> DataFrame:
    """Share of labelled rows (with a language) and of their calls inside the live scope."""
    rows = labelled.where(F.col("LanguageName").isNotNull())
    kept = F.col("SemesterCategory").isin(list(segments)) & F.col("LanguageName").isin(list(languages))
    return (rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("kept_rows"),
                     F.sum("Calls").alias("_calls"),
                     F.coalesce(F.sum(F.when(kept, F.col("Calls"))), F.lit(0)).alias("_kept_calls"))
            .select("rows", "kept_rows", ratio("kept_rows", "rows", 100.0).alias("kept_pct"),
                    ratio("_kept_calls", "_calls", 100.0).alias("kept_calls_pct")))


# DuckDB statements of the report jobs at default parameters; tests compare the Spark plans
# against them. They build on the KPI statement of ``plans.kpi``.
def _kpi_sql() -> str:
    from reptier.plans.kpi import KPI_DAILY_SQL
    return KPI_DAILY_SQL


KPI_LABELLED_SQL = f"""
SELECT Date, strftime(Date, '%Y-%m') AS Month, RankDate, SemesterCategory, LanguageName,
  EmployeeID, 'Rep-' || upper(substr(md5(CAST(EmployeeID AS VARCHAR)), 1, 6)) AS Rep,
  Contacted, Acquisitions, Orders, ActualStatCRMCourseSOV, StatSOVCRM, UpsalesAmount, Calls,
  RankRegFromContacted, RankRegFromCalls,
  CASE WHEN RankRegFromCalls IS NULL THEN 'NA' WHEN RankRegFromCalls = -1 THEN 'Unranked'
       ELSE 'R' || CAST(RankRegFromCalls AS VARCHAR) END AS RankCalls,
  CASE WHEN RankRegFromContacted IS NULL THEN 'NA' WHEN RankRegFromContacted = -1 THEN 'Unranked'
       ELSE 'R' || CAST(RankRegFromContacted AS VARCHAR) END AS RankCont
FROM ({_kpi_sql()}) kpi
WHERE SemesterCategory IS NOT NULL
"""

_SUMS_SQL = """CAST(sum(Contacted) AS BIGINT) AS Contacted, CAST(sum(Calls) AS BIGINT) AS Calls,
  CAST(sum(Orders) AS BIGINT) AS Orders, CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions,
  CAST(coalesce(sum(StatSOVCRM), 0) AS DOUBLE) AS SOV,
  CAST(coalesce(sum(UpsalesAmount), 0) AS DOUBLE) AS Upsales"""

REPORT_TOTALS_SQL = f"""
SELECT CAST(sum(Calls) AS BIGINT) AS Calls, CAST(sum(Contacted) AS BIGINT) AS Contacted,
  CAST(sum(Orders) AS BIGINT) AS Orders, CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions,
  CAST(coalesce(sum(StatSOVCRM), 0) AS DOUBLE) AS SOV,
  CAST(coalesce(sum(UpsalesAmount), 0) AS DOUBLE) AS Upsales,
  count(DISTINCT EmployeeID) AS UniqueReps,
  strftime(min(Date), '%Y-%m-%d') AS DateMin, strftime(max(Date), '%Y-%m-%d') AS DateMax
FROM ({KPI_LABELLED_SQL}) l
"""

SEGMENT_TOTALS_SQL = f"""
SELECT SemesterCategory, {_SUMS_SQL}, count(DISTINCT EmployeeID) AS UniqueEmp
FROM ({KPI_LABELLED_SQL}) l GROUP BY SemesterCategory
"""


def _segment_rank_sql(raw: str, label: str) -> str:
    return f"""
WITH cells AS (
  SELECT SemesterCategory, {label}, {_SUMS_SQL}, count(DISTINCT EmployeeID) AS UniqueEmp
  FROM ({KPI_LABELLED_SQL}) l WHERE {raw} BETWEEN 1 AND 4
  GROUP BY SemesterCategory, {label})
SELECT *,
  100.0 * Calls / nullif(sum(Calls) OVER w, 0) AS CallShare,
  100.0 * Contacted / nullif(sum(Contacted) OVER w, 0) AS ContactShare,
  100.0 * Orders / nullif(sum(Orders) OVER w, 0) AS OrderShare,
  100.0 * SOV / nullif(sum(SOV) OVER w, 0) AS SOVShare,
  100.0 * Acquisitions / nullif(sum(Acquisitions) OVER w, 0) AS AcqShare,
  SOV / nullif(Calls, 0) AS SOVperCall,
  100.0 * Orders / nullif(Calls, 0) AS OrdersPerCall,
  SOV / nullif(Contacted, 0) AS SOVperContact,
  100.0 * Orders / nullif(Contacted, 0) AS OrdersPerContact,
  100.0 * Acquisitions / nullif(Calls, 0) AS AcqPerCall,
  100.0 * Acquisitions / nullif(Contacted, 0) AS AcqPerContact
FROM cells
WINDOW w AS (PARTITION BY SemesterCategory)
"""


SEGMENT_RANK_CALLS_SQL = _segment_rank_sql("RankRegFromCalls", "RankCalls")
SEGMENT_RANK_CONTACTED_SQL = _segment_rank_sql("RankRegFromContacted", "RankCont")

SEGMENT_BASELINES_SQL = f"""
SELECT SemesterCategory,
  CAST(coalesce(sum(StatSOVCRM), 0) AS DOUBLE) / nullif(sum(Calls), 0) AS BaselineSOVperCall,
  100.0 * sum(Orders) / nullif(sum(Calls), 0) AS BaselineOrdersPerCall
FROM ({KPI_LABELLED_SQL}) l WHERE RankRegFromCalls BETWEEN 1 AND 4
GROUP BY SemesterCategory
"""

SEGMENT_LANGUAGE_BASELINES_SQL = f"""
SELECT SemesterCategory, LanguageName,
  CAST(coalesce(sum(StatSOVCRM), 0) AS DOUBLE) / nullif(sum(Calls), 0) AS BaselineSOVperCall,
  100.0 * sum(Orders) / nullif(sum(Calls), 0) AS BaselineOrdersPerCall
FROM ({KPI_LABELLED_SQL}) l WHERE RankRegFromCalls BETWEEN 1 AND 4 AND LanguageName IS NOT NULL
GROUP BY SemesterCategory, LanguageName
"""

_SCORECARD_BODY_SQL = f"""
WITH reps AS (
  SELECT SemesterCategory, EmployeeID, min(Rep) AS Rep,
    CAST(sum(Contacted) AS BIGINT) AS Contacted, CAST(sum(Calls) AS BIGINT) AS Calls,
    CAST(sum(Orders) AS BIGINT) AS Orders, CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions,
    CAST(coalesce(sum(StatSOVCRM), 0) AS DOUBLE) AS SOV,
    avg(RankRegFromCalls) AS AvgRankCalls, avg(RankRegFromContacted) AS AvgRankCont
  FROM ({KPI_LABELLED_SQL}) l GROUP BY SemesterCategory, EmployeeID),
rated AS (
  SELECT r.*, SOV / nullif(Calls, 0) AS SOVperCall, SOV / nullif(Contacted, 0) AS SOVperContact,
    100.0 * Orders / nullif(Calls, 0) AS OrdersPerCall,
    100.0 * Orders / nullif(Contacted, 0) AS OrdersPerContact,
    100.0 * Acquisitions / nullif(Calls, 0) AS AcqPerCall,
    CASE WHEN Calls < 200 OR Contacted < 30 THEN 'Low'
         WHEN Calls < 1000 OR Contacted < 100 THEN 'Medium' ELSE 'High' END AS Confidence,
    b.BaselineSOVperCall, b.BaselineOrdersPerCall
  FROM reps r LEFT JOIN ({SEGMENT_BASELINES_SQL}) b ON b.SemesterCategory = r.SemesterCategory)
SELECT *, (SOVperCall / nullif(BaselineSOVperCall, 0) - 1) * 100 AS LiftSOVperCall,
  (OrdersPerCall / nullif(BaselineOrdersPerCall, 0) - 1) * 100 AS LiftOrdersPerCall
FROM rated
"""

REP_SCORECARD_SQL = f"""
SELECT SemesterCategory, Rep, Contacted, Calls, Orders, Acquisitions,
  round_even(SOV, 3) AS SOV, round_even(AvgRankCalls, 3) AS AvgRankCalls,
  round_even(AvgRankCont, 3) AS AvgRankCont, round_even(SOVperCall, 3) AS SOVperCall,
  round_even(SOVperContact, 3) AS SOVperContact, round_even(OrdersPerCall, 3) AS OrdersPerCall,
  round_even(OrdersPerContact, 3) AS OrdersPerContact, round_even(AcqPerCall, 3) AS AcqPerCall,
  Confidence, round_even(BaselineSOVperCall, 3) AS BaselineSOVperCall,
  round_even(BaselineOrdersPerCall, 3) AS BaselineOrdersPerCall,
  round_even(LiftSOVperCall, 3) AS LiftSOVperCall,
  round_even(LiftOrdersPerCall, 3) AS LiftOrdersPerCall
FROM ({_SCORECARD_BODY_SQL}) s
"""


def _monthly_sql(language: bool, scope: bool = False) -> str:
    lang = "LanguageName, " if language else ""
    where = "WHERE LanguageName IS NOT NULL" if language else ""
    if scope:
        where += (" AND SemesterCategory IN ('Hebrew Related', 'Biblical Related')"
                  " AND LanguageName IN ('English', 'Spanish')")
    return f"""
SELECT Month, SemesterCategory, {lang}Rep, RankCalls, RankCont,
  CAST(sum(Calls) AS BIGINT) AS Calls, CAST(sum(Contacted) AS BIGINT) AS Contacted,
  CAST(sum(Orders) AS BIGINT) AS Orders, CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions,
  round(CAST(coalesce(sum(ActualStatCRMCourseSOV), 0) AS DOUBLE), 2) AS SOV,
  round(CAST(coalesce(sum(UpsalesAmount), 0) AS DOUBLE), 2) AS Upsales
FROM ({KPI_LABELLED_SQL}) l {where}
GROUP BY ALL
"""


MONTHLY_FACTS_SQL = _monthly_sql(False)
MONTHLY_FACTS_LANGUAGE_SQL = _monthly_sql(True)
MONTHLY_FACTS_LIVE_SQL = _monthly_sql(True, scope=True)

EXPORT_METADATA_SQL = f"""
WITH facts AS ({MONTHLY_FACTS_LANGUAGE_SQL}),
span AS (SELECT strftime(min(Date), '%Y-%m-%d') AS DateMin,
                strftime(max(Date), '%Y-%m-%d') AS DateMax
         FROM ({KPI_LABELLED_SQL}) l WHERE LanguageName IS NOT NULL)
SELECT DateMin, DateMax,
  (SELECT list(DISTINCT Month ORDER BY Month) FROM facts) AS Months,
  (SELECT list(DISTINCT SemesterCategory ORDER BY SemesterCategory) FROM facts) AS Schools,
  (SELECT list(DISTINCT LanguageName ORDER BY LanguageName) FROM facts) AS Languages,
  TIMESTAMP '2025-07-01 00:00:00' AS GeneratedAt,
  (SELECT count(*) FROM facts) AS TotalRows
FROM span
"""

PSEUDONYM_MAP_SQL = """
SELECT EmployeeID, 'Rep-' || upper(substr(md5(CAST(EmployeeID AS VARCHAR)), 1, 6)) AS Rep
FROM rep_dim
"""

PSEUDONYM_COLLISIONS_SQL = f"""
SELECT Rep, count(DISTINCT EmployeeID) AS reps, list(DISTINCT EmployeeID ORDER BY EmployeeID) AS ids
FROM ({PSEUDONYM_MAP_SQL}) p GROUP BY Rep HAVING count(DISTINCT EmployeeID) >= 2
"""

SEGMENT_LANGUAGE_RANK_CALLS_SQL = f"""
WITH cells AS (
  SELECT SemesterCategory, LanguageName, RankCalls, CAST(sum(Calls) AS BIGINT) AS Calls,
    CAST(sum(Contacted) AS BIGINT) AS Contacted, CAST(sum(Orders) AS BIGINT) AS Orders,
    CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions,
    CAST(coalesce(sum(StatSOVCRM), 0) AS DOUBLE) AS SOV
  FROM ({KPI_LABELLED_SQL}) l
  WHERE RankRegFromCalls BETWEEN 1 AND 4 AND LanguageName IS NOT NULL
  GROUP BY ALL)
SELECT *, 100.0 * Calls / nullif(sum(Calls) OVER w, 0) AS CallShare,
  100.0 * SOV / nullif(sum(SOV) OVER w, 0) AS SOVShare,
  SOV / nullif(Calls, 0) AS SOVperCall, 100.0 * Orders / nullif(Calls, 0) AS OrdersPerCall
FROM cells WINDOW w AS (PARTITION BY SemesterCategory, LanguageName)
"""

SEGMENT_LANGUAGE_TOTALS_SQL = f"""
WITH cells AS (
  SELECT SemesterCategory, LanguageName, CAST(sum(Calls) AS BIGINT) AS Calls,
    CAST(sum(Contacted) AS BIGINT) AS Contacted, CAST(sum(Orders) AS BIGINT) AS Orders,
    CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions,
    CAST(coalesce(sum(ActualStatCRMCourseSOV), 0) AS DOUBLE) AS SOV,
    count(DISTINCT EmployeeID) AS reps
  FROM ({KPI_LABELLED_SQL}) l WHERE LanguageName IS NOT NULL GROUP BY ALL)
SELECT *, 100.0 * Calls / nullif(sum(Calls) OVER (PARTITION BY SemesterCategory), 0) AS CallShare,
  SOV / nullif(Calls, 0) AS SOVperCall
FROM cells
"""

LIVE_SCOPE_SHARE_SQL = f"""
WITH t AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE SemesterCategory IN ('Hebrew Related', 'Biblical Related')
                     AND LanguageName IN ('English', 'Spanish')) AS kept_rows,
    sum(Calls) AS calls,
    coalesce(sum(Calls) FILTER (WHERE SemesterCategory IN ('Hebrew Related', 'Biblical Related')
                     AND LanguageName IN ('English', 'Spanish')), 0) AS kept_calls
  FROM ({KPI_LABELLED_SQL}) l WHERE LanguageName IS NOT NULL)
SELECT rows, kept_rows, 100.0 * kept_rows / nullif(rows, 0) AS kept_pct,
  100.0 * kept_calls / nullif(calls, 0) AS kept_calls_pct
FROM t
"""
