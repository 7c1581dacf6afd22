"""Checks of the raw facts: unknown keys, NULL counters, repeated loads, late rows,
unmapped categories, reversals and activity dropped by the roster.

Every job aggregates before it joins: facts are first reduced to counts per key (map-side
combined), and only those small results meet the dimensions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reptier import config
from reptier.functions import dates
from reptier.functions.rates import ratio
from reptier.functions.segments import is_canonical
from reptier.sources.warehouse import (FACTS, REP_COLUMN, ROW_ID, Warehouse, day_of,
                                       days_between)

# Counter and amount columns of each fact.
COUNTERS = {
    "rep_calls": ["CallCounter"], "rep_leads": ["LeadCounter"],
    "rep_orders": ["OrderCounter", "ActualStatCRMCourseSOV", "StatSOVCRM"],
    "rep_acquisitions": ["StudentCounter"], "rep_upsales": ["UpsalesAmount"],
}
TYPE_COLUMN = {"rep_orders": "SubOrderTypeID", "rep_upsales": "SubOrderTypeID",
               "rep_acquisitions": "FirstSubOrderTypeID"}


def _flagged(wh: Warehouse, table: str, as_of: dt.date) -> DataFrame:
    """Fact rows with one boolean column per problem."""
    df = wh.table(table)
    rep = REP_COLUMN[table]
    sem = wh.semester_dim.select("gk_semester", F.lit(True).alias("_sem_ok"))
    lang = wh.language_dim.select(F.col("LanguageID").alias("MainLanguageID"),
                                  F.lit(True).alias("_lang_ok"))
    reps = wh.rep_dim.select(F.col("EmployeeID").alias(rep), F.lit(True).alias("_rep_ok"))
    df = df.join(sem, "gk_semester", "left").join(lang, "MainLanguageID", "left") \
        .join(reps, rep, "left")
    flags: dict[str, Column] = {
        "null_semester": F.col("gk_semester").isNull(),
        "unknown_semester": F.col("gk_semester").isNotNull() & F.col("_sem_ok").isNull(),
        "unknown_language": F.col("_lang_ok").isNull(),
        "unknown_rep": F.col("_rep_ok").isNull(),
    }
    if table == "rep_leads":
        st = wh.lead_status_dim.select("LeadStatusID", F.lit(True).alias("_st_ok"))
        df = df.join(st, "LeadStatusID", "left")
        flags["unknown_status"] = F.col("_st_ok").isNull()
    if table in TYPE_COLUMN:
        tc = TYPE_COLUMN[table]
        ty = wh.order_type_dim.select(F.col("SubOrderTypeID").alias(tc),
                                      F.lit(True).alias("_ty_ok"))
        df = df.join(ty, tc, "left")
        flags["unknown_type"] = F.col("_ty_ok").isNull()
    flags["null_counter"] = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COUNTERS[table]])
    flags["future_date"] = day_of("Date") > F.lit(as_of)
    return df.select(*wh.table(table).columns,
                     *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()])


PROBLEMS = ["null_semester", "unknown_semester", "unknown_language", "unknown_rep",
            "unknown_status", "unknown_type", "null_counter", "future_date"]
UNKNOWN_KEY_PROBLEMS = ["null_semester", "unknown_semester", "unknown_language", "unknown_rep",
                        "unknown_status", "unknown_type"]


def fact_validation(wh: Warehouse, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Rows per fact table and problem (only counts above 0)."""
    parts = []
    for table in FACTS:
        flagged = _flagged(wh, table, as_of)
        present = [p for p in PROBLEMS if p in flagged.columns]
        counts = flagged.agg(*[F.count_if(p).alias(p) for p in present])
        stack = ", ".join(f"'{p}', {p}" for p in present)
        parts.append(counts.select(F.lit(table).alias("fact_table"),
                                   F.expr(f"stack({len(present)}, {stack}) AS (problem, rows)")))
    return reduce(DataFrame.unionByName, parts).where(F.col("rows") > 0)


def quarantine(wh: Warehouse, as_of: dt.date = config.AS_OF) -> dict[str, DataFrame]:
    """Per fact, the rows with an unknown or missing key, with the list of their problems."""
    out = {}
    for table in FACTS:
        flagged = _flagged(wh, table, as_of)
        present = [p for p in UNKNOWN_KEY_PROBLEMS if p in flagged.columns]
        problems = F.filter(F.array(*[F.when(F.col(p), F.lit(p)) for p in present]),
                            lambda x: x.isNotNull())
        out[table] = (flagged.where(reduce(lambda a, b: a | b, [F.col(p) for p in present]))
                      .select(*wh.table(table).columns, problems.alias("problems")))
    return out


def duplicate_loads(wh: Warehouse) -> DataFrame:
    """Ids loaded more than once, per fact table and month, and the extra rows they add."""
    parts = []
    for table in FACTS:
        per_id = (wh.table(table).groupBy(ROW_ID[table], dates.month_label(day_of("Date"))
                                          .alias("month")).count()
                  .where(F.col("count") > 1))
        parts.append(per_id.groupBy("month").agg(
            F.count(F.lit(1)).alias("ids_repeated"),
            F.sum(F.col("count") - 1).cast("bigint").alias("extra_rows"))
            .select(F.lit(table).alias("fact_table"), "month", "ids_repeated", "extra_rows"))
    return reduce(DataFrame.unionByName, parts)


def affected_sundays(day: Column, first: dt.date, last: dt.date,
                     window_days: int = config.WINDOW_DAYS) -> Column:
    """Number of snapshot Sundays in [first, last] whose window holds ``day``."""
    lo = F.greatest(day, F.lit(first))
    hi = F.least(F.date_add(day, window_days), F.lit(last))
    lo_sunday = F.when(dates.is_sunday(lo), lo).otherwise(F.date_add(dates.week_start(lo), 7))
    hi_sunday = dates.week_start(hi)
    n = F.floor(F.datediff(hi_sunday, lo_sunday) / 7) + 1
    return F.greatest(n, F.lit(0)).cast("int")


def late_arrivals(wh: Warehouse, min_lag_days: int = 2, as_of: dt.date = config.AS_OF,
                  backfill_from: dt.date = config.BACKFILL_FROM) -> DataFrame:
    """Per fact table and day: rows loaded more than ``min_lag_days`` days after their day,
    their load-time range, and how many snapshot Sundays they change."""
    first, last = dates.snapshot_range(as_of, backfill_from)
    parts = []
    for table in FACTS:
        df = wh.table(table).select(day_of("Date").alias("day"), "LoadedAt")
        late = df.where(F.datediff(F.to_date("LoadedAt"), F.col("day")) > min_lag_days)
        parts.append(late.groupBy("day").agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.min("LoadedAt").cast("timestamp").alias("first_loaded"),
            F.max("LoadedAt").cast("timestamp").alias("last_loaded"))
            .select(F.lit(table).alias("fact_table"), "day", "late_rows", "first_loaded",
                    "last_loaded",
                    affected_sundays(F.col("day"), first, last).alias("affected_sundays")))
    return reduce(DataFrame.unionByName, parts)


def roster_gaps(wh: Warehouse, kpi_from: dt.date = config.KPI_FROM,
                as_of: dt.date = config.AS_OF) -> DataFrame:
    """Activity of known reps in weeks they were not on the roster (dropped by the jobs)."""
    span = days_between(kpi_from, as_of)
    def weekly(table: str, rows_col: str, calls: bool = False) -> DataFrame:
        df = wh.table(table).where(span)
        return df.select(F.col(REP_COLUMN[table]).alias("EmployeeID"),
                         dates.week_start(day_of("Date")).alias("week"),
                         F.lit(1).alias(rows_col),
                         (F.coalesce(F.col("CallCounter"), F.lit(0)) if calls else F.lit(0))
                         .cast("bigint").alias("calls"))
    cols = ["call_rows", "lead_rows", "order_rows"]
    parts = [weekly("rep_calls", "call_rows", True), weekly("rep_leads", "lead_rows"),
             weekly("rep_orders", "order_rows")]
    parts = [p.select("EmployeeID", "week", *[(F.col(c) if c in p.columns else F.lit(0)).alias(c)
                                              for c in cols], "calls") for p in parts]
    per_week = reduce(DataFrame.unionByName, parts).groupBy("EmployeeID", "week").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols],
        F.sum("calls").cast("bigint").alias("calls"))
    roster = wh.rep_roster.select("EmployeeID", F.col("Date").alias("week"))
    return (per_week.join(wh.rep_dim.select("EmployeeID"), "EmployeeID", "left_semi")
            .join(roster, ["EmployeeID", "week"], "left_anti"))


def unmapped_categories(wh: Warehouse, segment_keys: dict[str, int] | None = None) -> DataFrame:
    """Categories that match no canonical segment, with the fact rows that fall to -1."""
    sem = wh.semester_dim
    unmapped = sem.where(~F.coalesce(is_canonical("Category", segment_keys), F.lit(False)))
    def per_key(table: str, out: str) -> DataFrame:
        return wh.table(table).groupBy("gk_semester").agg(F.count(F.lit(1)).alias(out))
    counts = (per_key("rep_calls", "call_rows")
              .join(per_key("rep_leads", "lead_rows"), "gk_semester", "full")
              .join(per_key("rep_orders", "order_rows"), "gk_semester", "full"))
    return (unmapped.join(counts, "gk_semester", "left")
            .groupBy("Category")
            .agg(F.count(F.lit(1)).alias("semesters"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ["call_rows", "lead_rows", "order_rows"]]))


def order_reversals(wh: Warehouse) -> DataFrame:
    """New-business orders and revenue cancelled by negative rows, per month and category."""
    new_type = wh.order_type_dim.where(F.col("OrderTypeName") == config.NEW_ORDER_TYPE) \
        .select("SubOrderTypeID")
    rows = (wh.rep_orders.join(new_type, "SubOrderTypeID", "left_semi")
            .join(wh.semester_dim, "gk_semester"))
    n = F.col("OrderCounter")
    sov = F.coalesce(F.col("ActualStatCRMCourseSOV"), F.lit(0).cast("decimal(18,2)"))
    agg = rows.groupBy(dates.month_label(day_of("Date")).alias("Month"), "Category").agg(
        F.coalesce(F.sum(F.when(n > 0, n)), F.lit(0)).cast("bigint").alias("gross_orders"),
        (-F.coalesce(F.sum(F.when(n < 0, n)), F.lit(0))).cast("bigint").alias("reversed_orders"),
        F.coalesce(F.sum(F.when(n > 0, sov)), F.lit(0)).cast("decimal(28,2)").alias("gross_sov"),
        (-F.coalesce(F.sum(F.when(n < 0, sov)), F.lit(0))).cast("decimal(28,2)")
        .alias("reversed_sov"))
    return agg.select("*", ratio("reversed_sov", "gross_sov", 100.0).alias("reversal_pct"))


# DuckDB statements of the fact-quality jobs at default parameters; tests compare against them.
def _fact_union_sql(select: str, where: str = "", tables=FACTS) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS fact_table, {select.format(id=ROW_ID[t], rep=REP_COLUMN[t])} "
        f"FROM {t} {where}" for t in tables)


DUPLICATE_LOADS_SQL = f"""
WITH ids AS ({_fact_union_sql("{id} AS id, strftime(CAST(Date AS DATE), '%Y-%m') AS month")}),
per AS (SELECT fact_table, month, id, count(*) AS n FROM ids GROUP BY ALL HAVING count(*) > 1)
SELECT fact_table, month, count(*) AS ids_repeated, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM per GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""
WITH rows AS ({_fact_union_sql("CAST(Date AS DATE) AS day, LoadedAt")}),
late AS (SELECT * FROM rows WHERE CAST(LoadedAt AS DATE) - day > 2),
sundays AS (SELECT CAST(s AS DATE) AS S
            FROM range(TIMESTAMP '2023-12-31', TIMESTAMP '2025-06-30', INTERVAL 7 DAY) t(s))
SELECT fact_table, day, count(*) AS late_rows, min(LoadedAt) AS first_loaded,
  max(LoadedAt) AS last_loaded,
  CAST((SELECT count(*) FROM sundays WHERE S BETWEEN day AND day + 70) AS INTEGER) AS affected_sundays
FROM late GROUP BY ALL
"""

ROSTER_GAPS_SQL = """
WITH rows AS (
  SELECT EmployeeID, CAST(Date AS DATE) AS day, 1 AS c, 0 AS l, 0 AS o,
    coalesce(CallCounter, 0) AS calls FROM rep_calls
  UNION ALL SELECT SalePersonID, CAST(Date AS DATE), 0, 1, 0, 0 FROM rep_leads
  UNION ALL SELECT EmployeeID, CAST(Date AS DATE), 0, 0, 1, 0 FROM rep_orders),
w AS (SELECT EmployeeID, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week, c, l, o, calls
      FROM rows WHERE day >= DATE '2024-01-01' AND day < DATE '2025-07-01'
        AND EmployeeID IN (SELECT EmployeeID FROM rep_dim))
SELECT EmployeeID, week, CAST(sum(c) AS BIGINT) AS call_rows, CAST(sum(l) AS BIGINT) AS lead_rows,
  CAST(sum(o) AS BIGINT) AS order_rows, CAST(sum(calls) AS BIGINT) AS calls
FROM w
WHERE NOT EXISTS (SELECT 1 FROM rep_roster r WHERE r.EmployeeID = w.EmployeeID AND r.Date = w.week)
GROUP BY ALL
"""

UNMAPPED_CATEGORIES_SQL = """
WITH u AS (SELECT * FROM semester_dim WHERE Category IS NULL OR Category NOT IN
           ('Biblical Related', 'Hebrew Related', 'Langaroo', 'Popular Languages', 'Coding'))
SELECT Category, count(*) AS semesters,
  CAST(coalesce(sum((SELECT count(*) FROM rep_calls f WHERE f.gk_semester = u.gk_semester)), 0) AS BIGINT) AS call_rows,
  CAST(coalesce(sum((SELECT count(*) FROM rep_leads f WHERE f.gk_semester = u.gk_semester)), 0) AS BIGINT) AS lead_rows,
  CAST(coalesce(sum((SELECT count(*) FROM rep_orders f WHERE f.gk_semester = u.gk_semester)), 0) AS BIGINT) AS order_rows
FROM u GROUP BY Category
"""

ORDER_REVERSALS_SQL = """
WITH o AS (
  SELECT strftime(CAST(f.Date AS DATE), '%Y-%m') AS Month, d.Category, f.OrderCounter AS n,
    coalesce(f.ActualStatCRMCourseSOV, 0) AS sov
  FROM rep_orders f JOIN semester_dim d ON d.gk_semester = f.gk_semester
  JOIN order_type_dim t ON t.SubOrderTypeID = f.SubOrderTypeID
  WHERE t.OrderTypeName = 'New'),
a AS (
  SELECT Month, Category,
    CAST(coalesce(sum(n) FILTER (WHERE n > 0), 0) AS BIGINT) AS gross_orders,
    CAST(-coalesce(sum(n) FILTER (WHERE n < 0), 0) AS BIGINT) AS reversed_orders,
    CAST(coalesce(sum(sov) FILTER (WHERE n > 0), 0) AS DECIMAL(28,2)) AS gross_sov,
    CAST(-coalesce(sum(sov) FILTER (WHERE n < 0), 0) AS DECIMAL(28,2)) AS reversed_sov
  FROM o GROUP BY ALL)
SELECT *, CASE WHEN gross_sov <> 0 THEN 100.0 * CAST(reversed_sov AS DOUBLE) / CAST(gross_sov AS DOUBLE) END AS reversal_pct
FROM a
"""


def _validation_sql() -> str:
    parts = []
    for t in FACTS:
        rep = REP_COLUMN[t]
        checks = {
            "null_semester": "f.gk_semester IS NULL",
            "unknown_semester": "f.gk_semester IS NOT NULL AND f.gk_semester NOT IN (SELECT gk_semester FROM semester_dim)",
            "unknown_language": "f.MainLanguageID NOT IN (SELECT LanguageID FROM language_dim)",
            "unknown_rep": f"f.{rep} NOT IN (SELECT EmployeeID FROM rep_dim)",
        }
        if t == "rep_leads":
            checks["unknown_status"] = "f.LeadStatusID NOT IN (SELECT LeadStatusID FROM lead_status_dim)"
        if t in TYPE_COLUMN:
            checks["unknown_type"] = f"f.{TYPE_COLUMN[t]} NOT IN (SELECT SubOrderTypeID FROM order_type_dim)"
        checks["null_counter"] = " OR ".join(f"f.{c} IS NULL" for c in COUNTERS[t])
        checks["future_date"] = "CAST(f.Date AS DATE) > DATE '2025-07-01'"
        for name, cond in checks.items():
            parts.append(f"SELECT '{t}' AS fact_table, '{name}' AS problem, "
                         f"count(*) FILTER (WHERE {cond}) AS rows FROM {t} f")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v WHERE rows > 0"


FACT_VALIDATION_SQL = _validation_sql()
