"""Stored rank and KPI tables: full rebuild, weekly refresh, load-time incremental refresh,
upsert, and the file exports of the reports.

The rank table is partitioned by snapshot Sunday and the KPI table by day, so every refresh
rewrites only the partitions it recomputed. Incremental refreshes keep an append-only log
of load-time watermarks next to the table: a run reads the greatest watermark, processes
rows loaded after it, replaces the affected partitions and only then appends the new
watermark, so a run stopped half-way is repeated from the same point.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reptier import config
from reptier.functions import dates
from reptier.plans import kpi as kpi_plans
from reptier.plans import ranking, reports
from reptier.sources import tables
from reptier.sources.warehouse import Warehouse, day_of, moment

RANK_SORT = ["gk_semester", "MainLanguageID", "RankRegFromCalls", "EmployeeID"]
RANK_KEY = ["EmployeeID", "Date", "gk_semester", "MainLanguageID"]


def _sundays(first: dt.date, last: dt.date) -> list[dt.date]:
    n = (last - first).days // 7
    return [first + dt.timedelta(days=7 * i) for i in range(n + 1)]


def rank_backfill(wh: Warehouse, table_path: str, as_of: dt.date = config.AS_OF,
                  runs_path: str | None = None) -> DataFrame:
    """Rebuild the rank table for every snapshot Sunday and replace the stored table.

    Rows with a NULL language cannot be stored; they are left out and their number is
    appended to ``runs_path`` (default ``<table_path>_runs``). An incremental refresh of the same
    table continues from here. Returns the stored rows.
    """
    spark = wh.spark
    _, _, newest = _touched(_new_rows(wh, RANK_FACTS, None))
    ranks = tables.materialise(ranking.rank_history(wh, as_of=as_of))
    tables.write_replacing(ranks.where(F.col("MainLanguageID").isNotNull()), table_path, "Date",
                           RANK_SORT)
    left_out = ranks.where(F.col("MainLanguageID").isNull()).count()
    schema = "as_of date, null_language_rows bigint"
    spark.createDataFrame([(as_of, left_out)], schema).coalesce(1).write.mode("append") \
        .parquet(runs_path or f"{table_path.rstrip('/')}_runs")
    tables.record_watermark(spark, f"{table_path.rstrip('/')}_watermark", newest, as_of)
    return tables.read_table(spark, table_path, tables.RANK_SCHEMA)


def rank_weekly_refresh(wh: Warehouse, table_path: str, from_sunday: dt.date | None = None,
                        to_sunday: dt.date | None = None, as_of: dt.date = config.AS_OF
                        ) -> DataFrame:
    """Recompute the Sundays from ``from_sunday`` to ``to_sunday`` (default: the last one)
    and replace only those weeks of the stored table, emptying weeks left without rows. Days
    that are not Sundays, or lie outside the snapshots, add nothing to the range."""
    first, last = dates.snapshot_range(as_of)
    lo = max(first, dates.sunday_on_or_before((from_sunday or last) + dt.timedelta(days=6)))
    hi = min(last, dates.sunday_on_or_before(to_sunday or last))
    if lo > hi:
        return wh.spark.createDataFrame([], tables.RANK_SCHEMA)
    ranks = ranking.rank_history(wh, as_of=as_of, sundays=(lo, hi)).where(F.col("MainLanguageID").isNotNull())
    tables.write_partitions(ranks, table_path, "Date", _sundays(lo, hi), tables.RANK_SCHEMA,
                            RANK_SORT)
    return tables.read_table(wh.spark, table_path, tables.RANK_SCHEMA) \
        .where(F.col("Date").between(F.lit(lo), F.lit(hi)))


def _new_rows(wh: Warehouse, facts: tuple[str, ...], watermark: dt.datetime | None) -> DataFrame:
    parts = []
    for name in facts:
        df = wh.table(name)
        if watermark is not None:
            df = df.where(F.col("LoadedAt") > moment(watermark))
        parts.append(df.select(day_of("Date").alias("day"), "LoadedAt", F.lit(name in RANK_FACTS).alias("ranked")))
    return reduce(DataFrame.unionByName, parts)


def _touched(new_rows: DataFrame) -> tuple[list[dt.date], list[dt.date], dt.datetime | None]:
    """Distinct days of the new rows (bounded by the calendar), those of them with rows that count for
    ranks, and the greatest load time."""
    days = new_rows.groupBy("day").agg(F.max("LoadedAt").alias("m"), F.bool_or("ranked").alias("ranked")).collect()
    return [r["day"] for r in days], [r["day"] for r in days if r["ranked"]], max((r["m"] for r in days), default=None)


def _sundays_holding(days: list[dt.date], first: dt.date, last: dt.date,
                     window_days: int = config.WINDOW_DAYS) -> list[dt.date]:
    """Snapshot Sundays in [first, last] whose trailing window holds any of ``days``."""
    out = set()
    for d in days:
        s = d if d.weekday() == 6 else dates.sunday_on_or_before(d) + dt.timedelta(days=7)
        while s <= d + dt.timedelta(days=window_days):
            if first <= s <= last:
                out.add(s)
            s += dt.timedelta(days=7)
    return sorted(out)


def _ranks_for(wh: Warehouse, sundays: list[dt.date], as_of: dt.date) -> DataFrame:
    """Rank rows of exactly ``sundays`` from one pass over their windows. Activity is dropped as
    soon as it falls to another Sunday, before anything is counted or ranked."""
    ranks = ranking.rank_history(wh, as_of=as_of, sundays=(min(sundays), max(sundays)))
    return ranks.where(F.col("Date").isin(sundays))


def _counts(spark, path: str, schema: T.StructType, col: str, values: list[dt.date],
            out: str) -> DataFrame:
    stored = tables.read_table(spark, path, schema).where(F.col(col).isin(values)) \
        .groupBy(col).agg(F.count(F.lit(1)).alias(out))
    keys = spark.createDataFrame([(v,) for v in values], f"{col} date")
    return keys.join(stored, col, "left").select(col, F.coalesce(out, F.lit(0)).alias(out))


RANK_FACTS = ("rep_leads", "rep_orders", "rep_calls")


def rank_incremental_refresh(wh: Warehouse, table_path: str, state_path: str | None = None,
                             as_of: dt.date = config.AS_OF) -> DataFrame:
    """Bring the rank table up to date with the lead, order and call rows loaded after the
    stored watermark: every Sunday whose window holds one of their days is recomputed from all
    facts and replaced, and so is every Sunday that became a snapshot since the last run.
    Returns (Date, rank_rows) per Sunday replaced."""
    spark = wh.spark
    state_path = state_path or f"{table_path.rstrip('/')}_watermark"
    watermark, ranked_until = tables.latest_watermark(spark, state_path)
    days, _, newest = _touched(_new_rows(wh, RANK_FACTS, watermark))
    first, last = dates.snapshot_range(as_of)
    unseen = first if ranked_until is None else dates.snapshot_range(ranked_until)[1] + dt.timedelta(days=7)
    sundays = sorted({*_sundays_holding(days, first, last), *_sundays(max(first, unseen), last)})
    empty = spark.createDataFrame([], "Date date, rank_rows bigint")
    if sundays:
        ranks = _ranks_for(wh, sundays, as_of).where(F.col("MainLanguageID").isNotNull())
        tables.write_partitions(ranks, table_path, "Date", sundays, tables.RANK_SCHEMA, RANK_SORT)
    tables.record_watermark(spark, state_path, newest or watermark, as_of)
    if not sundays:
        return empty
    return _counts(spark, table_path, tables.RANK_SCHEMA, "Date", sundays, "rank_rows")


def rank_table_merge(wh: Warehouse, table_path: str, updates: DataFrame | None = None,
                     as_of: dt.date = config.AS_OF) -> DataFrame:
    """Upsert rank rows by (EmployeeID, Date, gk_semester, MainLanguageID).

    Stored rows whose key appears in ``updates`` are replaced by the update rows of that key;
    other stored rows of the touched Sundays stay. ``updates`` defaults to the recomputed
    rows of the last Sunday. Returns the stored rows of the touched Sundays.
    """
    spark = wh.spark
    if updates is None:
        last = dates.sunday_on_or_before(as_of)
        updates = ranking.rank_history(wh, as_of=as_of, sundays=(last, last))
    updates = tables.materialise(updates.select(*tables.RANK_SCHEMA.names)
                                 .where(F.col("MainLanguageID").isNotNull()))
    touched = [r[0] for r in updates.select("Date").distinct().collect()]
    if tables.table_exists(spark, table_path):
        stored = tables.read_table(spark, table_path, tables.RANK_SCHEMA) \
            .where(F.col("Date").isin(touched))
        kept = stored.join(updates.select(*RANK_KEY).distinct(), RANK_KEY, "left_anti")
        merged = tables.materialise(kept.unionByName(updates))
    else:
        merged = updates
    tables.write_partitions(merged, table_path, "Date", touched, tables.RANK_SCHEMA, RANK_SORT)
    return tables.read_table(spark, table_path, tables.RANK_SCHEMA).where(F.col("Date").isin(touched))


ALL_FACTS = ("rep_leads", "rep_acquisitions", "rep_orders", "rep_upsales", "rep_calls")


def kpi_incremental_refresh(wh: Warehouse, table_path: str, state_path: str | None = None,
                            kpi_from: dt.date = config.KPI_FROM,
                            as_of: dt.date = config.AS_OF, rank_table: str | None = None) -> DataFrame:
    """Keep a stored daily KPI table current from the rows loaded after the watermark.

    The days recomputed are the days of the new rows, plus the days of every week whose
    ranks those rows can change (a lead, order or call reaches 10 or 11 snapshot Sundays), plus
    that closed since the last run, all within [kpi_from, as_of). Ranks are taken from ``rank_table``,
    a stored one that is up to date, or computed. Returns (Date, kpi_rows) per day replaced.
    """
    spark = wh.spark
    state_path = state_path or f"{table_path.rstrip('/')}_watermark"
    watermark, closed_until = tables.latest_watermark(spark, state_path)
    days, rank_days, newest = _touched(_new_rows(wh, ALL_FACTS, watermark))
    empty = spark.createDataFrame([], "Date date, kpi_rows bigint")
    first, last = dates.snapshot_range(as_of)
    open_days = (as_of - closed_until).days if closed_until else 0
    touched = {*days, *(closed_until + dt.timedelta(days=i) for i in range(open_days))}
    for s in _sundays_holding(rank_days, first, last):
        touched.update(s + dt.timedelta(days=i) for i in range(7))
    touched = sorted(d for d in touched if kpi_from <= d < as_of)
    if touched:
        weeks = sorted({dates.sunday_on_or_before(d) for d in touched})
        ranks = (tables.read_table(spark, rank_table, tables.RANK_SCHEMA).where(F.col("Date").isin(weeks)) if rank_table
                 else _ranks_for(wh, weeks, as_of))
        days_of_weeks = kpi_plans.kpi_daily(wh, min(touched), max(touched) + dt.timedelta(days=1), ranks=ranks, view_name=None)
        tables.write_partitions(days_of_weeks.where(F.col("Date").isin(touched)), table_path, "Date", touched, tables.KPI_SCHEMA,
                                ["SemesterCategory", "LanguageName", "EmployeeID"])
    tables.record_watermark(spark, state_path, newest or watermark, as_of)
    if not touched:
        return empty
    return _counts(spark, table_path, tables.KPI_SCHEMA, "Date", touched, "kpi_rows")


def write_kpi_export(kpi: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an export of the KPI table (parquet or csv with a header)."""
    writer = kpi.select(*tables.KPI_SCHEMA.names).write.mode("overwrite")
    if fmt == "csv":
        writer.options(header="true", ignoreLeadingWhiteSpace="false",
                       ignoreTrailingWhiteSpace="false").csv(path)
    else:
        writer.format(fmt).save(path)


def read_kpi_export(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a KPI export with the fixed fifteen-column schema.

    A missing path raises, and so does a Parquet file without one of the columns or with one in a type
    that does not fit; a CSV value that does not fit raises when it is read.
    """
    if not tables.table_exists(spark, path):
        raise FileNotFoundError(f"KPI export not found: {path}")
    reader = spark.read.schema(tables.KPI_SCHEMA)
    if fmt == "csv":
        return reader.options(header="true", mode="FAILFAST", ignoreLeadingWhiteSpace="false",
                              ignoreTrailingWhiteSpace="false").csv(path)
    if fmt == "parquet":
        stored = reader.parquet(path)
        for file in stored.inputFiles():
            check_columns(file, spark.read.parquet(file).schema, tables.KPI_SCHEMA)
        return stored
    return reader.format(fmt).load(path).select(*tables.KPI_SCHEMA.names)


def check_columns(file: str, found: T.StructType, wanted: T.StructType) -> None:
    """Raise unless ``found`` has all columns of ``wanted``, each in its type or a narrower whole number."""
    types = {field.name: field.dataType for field in found}
    missing = sorted(set(wanted.names) - set(types))
    if missing:
        raise ValueError(f"{file} lacks the columns {', '.join(missing)}")
    for field in wanted:
        kind = types[field.name]
        if kind != field.dataType and not (isinstance(field.dataType, T.LongType) and isinstance(kind, T.IntegralType)):
            raise ValueError(f"{file}: {field.name} should be {field.dataType.simpleString()}, not {kind.simpleString()}")


def write_records(df: DataFrame, path: str) -> None:
    """Write published records as JSON, with nulls as null; rep ids and names are never published."""
    leaked = PRIVATE_COLUMNS & set(df.columns)
    if leaked:
        raise ValueError(f"{path} would publish {sorted(leaked)}")
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


REPORT_SECTIONS = ("report_totals", "segment_totals", "segment_rank_calls",
                   "segment_rank_contacted", "rep_scorecard")
PRIVATE_COLUMNS = {"EmployeeID", "EmployeeName"}


def report_sections(labelled: DataFrame) -> dict[str, DataFrame]:
    return {
        "report_totals": reports.report_totals(labelled),
        "segment_totals": reports.segment_totals(labelled),
        "segment_rank_calls": reports.segment_rank_cells(labelled, "calls"),
        "segment_rank_contacted": reports.segment_rank_cells(labelled, "contacted"),
        "rep_scorecard": reports.rep_scorecard(labelled),
    }


def report_export(labelled: DataFrame, out_dir: str) -> DataFrame:
    """Write the five sections of the all-time report as JSON records (nulls written as
    null). Returns (section, records) counted from the written files."""
    spark = labelled.sparkSession
    labelled = tables.materialise(labelled)
    counts = []
    for name, df in report_sections(labelled).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_records(df, path)
        counts.append(spark.read.schema(df.schema).json(path)
                      .agg(F.count(F.lit(1)).alias("records"))
                      .select(F.lit(name).alias("section"), "records"))
    return reduce(DataFrame.unionByName, counts)


COMPACT_KEYS = [("Month", "m"), ("SemesterCategory", "s"), ("LanguageName", "l"), ("Rep", "r"),
                ("RankCalls", "rc"), ("RankCont", "ro"), ("Calls", "c"), ("Contacted", "ct"),
                ("Orders", "o"), ("Acquisitions", "a"), ("SOV", "v"), ("Upsales", "u")]
COMPACT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for _, k in COMPACT_KEYS[:6]]
    + [T.StructField(k, T.LongType()) for _, k in COMPACT_KEYS[6:10]]
    + [T.StructField(k, T.DoubleType()) for _, k in COMPACT_KEYS[10:]])


def compact_export(labelled: DataFrame, out_dir: str,
                   generated_at: dt.datetime = dt.datetime(2025, 7, 1), by_language: bool = True,
                   scope: str | None = None) -> DataFrame:
    """Write the monthly facts with short keys and the metadata record as JSON.

    ``labelled`` holds the rows to publish; if they are a part of all rows, ``scope`` names that
    part in the metadata. They are read once: each fact keeps its first and last day for the metadata.
    Returns the fact records read back from the files.
    """
    spark = labelled.sparkSession
    days = F.array(F.min("Date"), F.max("Date")).alias("days")
    dated = tables.materialise(reports.monthly_facts(labelled, by_language=by_language, also=[days]))
    facts = dated.drop("days")
    keys = [(src, key) for src, key in COMPACT_KEYS if src in facts.columns]
    compact = facts.select(*[(F.round(F.col(src), 2) if key in ("v", "u") else
                              F.col(src).cast("bigint") if key in ("c", "ct", "o", "a")
                              else F.col(src)).alias(key) for src, key in keys])
    out = out_dir.rstrip("/")
    compact.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out}/facts")
    metadata = reports.export_metadata(dated.withColumn("Date", F.explode("days")), facts, generated_at)
    if scope:
        metadata = metadata.withColumn("Scope", F.lit(scope))
    metadata.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out}/meta")
    return spark.read.schema(T.StructType([COMPACT_SCHEMA[key] for _, key in keys])).json(f"{out}/facts")


def write_quarantine(quarantined: dict[str, DataFrame], out_dir: str) -> None:
    """Write the quarantined rows of each fact to ``<out_dir>/<fact>``."""
    for name, df in quarantined.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
