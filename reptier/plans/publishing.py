"""Publishing: the whole report from a stored KPI export, the weekly publication with its changes, and
distinct reps for any period from stored monthly figures.

What belongs together is written into a folder of its own, and becomes visible with one record that is
appended at the end. A job that stops half-way leaves no record, so readers still see the last whole
publication, and the job can simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reptier import config
from reptier.plans import reports, storage
from reptier.sources import tables
from reptier.sources.warehouse import Warehouse

RECORD = "published_at timestamp_ntz, folder string, as_of date, watermark timestamp_ntz"
CHANGE_KEYS = ["Month", "SemesterCategory", "LanguageName", "RankCalls"]


def last_published(spark: SparkSession, store: str) -> Row | None:
    """The record of the newest publication under ``store``, None before the first."""
    path = f"{store}/published"
    if not tables.table_exists(spark, path):
        return None
    records = spark.read.schema(RECORD).parquet(path).orderBy(F.col("published_at").desc()).limit(1).collect()
    return records[0] if records else None


def record_publication(spark: SparkSession, store: str, folder: str, as_of: dt.date | None = None,
                       watermark: dt.datetime | None = None) -> None:
    """Make the files under ``folder`` the current publication of ``store``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(now, folder, as_of, watermark)], RECORD).coalesce(1).write.mode("append").parquet(f"{store}/published")


def report_from_export(spark: SparkSession, export: str, store: str, fmt: str = "parquet") -> DataFrame:
    """Write the five sections of the report from a KPI export alone, as JSON with nulls kept.

    The export is checked first: a missing path, a missing column or a type that does not fit is an
    error, and nothing is written. Returns (section, records, Calls, Orders, SOV) of the written files,
    the last three as sums over a section's records.
    """
    labelled = reports.kpi_labelled(storage.read_kpi_export(spark, export, fmt))
    folder = f"{store}/report-{uuid.uuid4().hex}"
    written = []
    for name, section in storage.report_sections(labelled).items():
        storage.write_records(section, f"{folder}/{name}")
        total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
        written.append(spark.read.schema(section.schema).json(f"{folder}/{name}").agg(
            F.lit(name).alias("section"), F.count("*").alias("records"), total("Calls", "bigint"), total("Orders", "bigint"),
            total("SOV", "double")))
    record_publication(spark, store, folder)
    return reduce(DataFrame.unionByName, written)


def weekly_publish(wh: Warehouse, store: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Bring the stored ranks, the stored KPI table and the published monthly facts up to ``as_of`` and
    return what changed in the published figures.

    Ranks and KPI days are recomputed only where rows loaded since the last run, or days closed since,
    can change them; both tables keep their own place, so after a stop the next run goes on from there.
    The KPI table takes its ranks from the stored rank table, and the facts come from the stored KPI
    table. They are compared with the last publication that was finished. Without new rows or days
    nothing is published. A group that one publication lacks counts as 0 there.
    """
    spark, ranks, kpi = wh.spark, f"{store}/ranks", f"{store}/kpi"
    storage.rank_incremental_refresh(wh, ranks, as_of=as_of)
    storage.kpi_incremental_refresh(wh, kpi, as_of=as_of, rank_table=ranks)
    last, (watermark, _) = last_published(spark, store), tables.latest_watermark(spark, f"{kpi}_watermark")
    if last and (last["as_of"], last["watermark"]) == (as_of, watermark):
        return changes(published_facts(spark, last["folder"]), published_facts(spark, last["folder"]))
    folder = f"{store}/facts-{uuid.uuid4().hex}"
    labelled = reports.kpi_labelled(tables.read_table(spark, kpi, tables.KPI_SCHEMA))
    new = storage.compact_export(labelled, folder, generated_at=dt.datetime.combine(as_of, dt.time()))
    old = published_facts(spark, last["folder"]) if last else new.limit(0)
    record_publication(spark, store, folder, as_of, watermark)
    return changes(old, new)


def published_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly facts of one publication."""
    return spark.read.schema(storage.COMPACT_SCHEMA).json(f"{folder}/facts")


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups of monthly facts whose sums differ between two publications, with both values of each."""
    figures = {"Calls": ("c", "bigint"), "Orders": ("o", "bigint"), "SOV": ("v", "decimal(28,2)")}
    keys = [F.col(key).alias(name) for name, key in storage.COMPACT_KEYS if name in CHANGE_KEYS]
    rows = [facts.select(*keys, *[(F.col(key) if side == version else F.lit(0)).cast(kind).alias(f"{side}_{name}")
                                  for name, (key, kind) in figures.items() for side in ("old", "new")])
            for version, facts in (("old", old), ("new", new))]
    sums = rows[0].unionByName(rows[1]).groupBy(*CHANGE_KEYS).agg(
        *[F.sum(f"{side}_{name}").cast(kind).alias(f"{side}_{name}") for name, (_, kind) in figures.items() for side in ("old", "new")])
    return sums.where(" OR ".join(f"old_{name} <> new_{name}" for name in figures))


def store_active_reps(labelled: DataFrame, path: str) -> None:
    """Store who was active per month, segment, language and calls rank, as bitmaps of rep ids. Unlike
    counts, bitmaps can be merged: a rep in several months or cells is still one rep."""
    cell = ["Month", "SemesterCategory", "LanguageName", "RankCalls"]
    (labelled.where(F.col("LanguageName").isNotNull())
     .groupBy(*cell, F.bitmap_bucket_number("EmployeeID").alias("range"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("EmployeeID")).alias("reps"))
     .repartition("Month").write.mode("overwrite").partitionBy("Month").parquet(path))


def active_reps(spark: SparkSession, path: str, month_from: str = "2024-07", month_to: str = "2025-06") -> DataFrame:
    """Distinct active reps between two months, for every segment, language and calls rank and with any
    of them left open (NULL), from the figures of :func:`store_active_reps` alone."""
    schema = "SemesterCategory string, LanguageName string, RankCalls string, range bigint, reps binary, Month string"
    months = spark.read.schema(schema).parquet(path).where(F.col("Month").between(month_from, month_to))
    filters = ["SemesterCategory", "LanguageName", "RankCalls"]
    # Stored cells have no nulls, so a null always means an open filter.
    one = lambda bits: F.struct(*[(F.lit(None).cast("string") if bits >> i & 1 else F.col(c)).alias(c) for i, c in enumerate(filters)])
    cells = months.select("range", "reps", F.explode(F.array(*map(one, range(8)))).alias("cell"))
    return (cells.groupBy("cell", "range").agg(F.bitmap_count(F.bitmap_or_agg("reps")).alias("reps"))
            .groupBy("cell").agg(F.sum("reps").alias("UniqueEmp")).select("cell.*", "UniqueEmp"))


REPORT_FROM_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS section, count(*) AS records, CAST(coalesce(sum(Calls), 0) AS BIGINT) AS Calls, "
    f"CAST(coalesce(sum(Orders), 0) AS BIGINT) AS Orders, CAST(coalesce(sum(SOV), 0) AS DOUBLE) AS SOV FROM ({section})"
    for name, section in {
        "report_totals": reports.REPORT_TOTALS_SQL, "segment_totals": reports.SEGMENT_TOTALS_SQL,
        "segment_rank_calls": reports.SEGMENT_RANK_CALLS_SQL, "segment_rank_contacted": reports.SEGMENT_RANK_CONTACTED_SQL,
        "rep_scorecard": reports.REP_SCORECARD_SQL}.items())

ACTIVE_REPS_SQL = f"""
SELECT SemesterCategory, LanguageName, RankCalls, count(DISTINCT EmployeeID) AS UniqueEmp
FROM ({reports.KPI_LABELLED_SQL}) WHERE LanguageName IS NOT NULL AND Month BETWEEN '2024-07' AND '2025-06'
GROUP BY CUBE (SemesterCategory, LanguageName, RankCalls) HAVING count(*) > 0
"""
