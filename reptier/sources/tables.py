"""Stored tables of the jobs: the rank table, the KPI table, load-time watermarks, exports.

Tables are Parquet folders partitioned by a date column. Replacing a set of dates uses
Spark's dynamic partition overwrite, which rewrites only the partitions present in the
output; a date in the set that has no rows any more is replaced by an empty partition.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reptier.session import checkpoint_dir

L, I, D = T.LongType(), T.IntegerType(), T.DateType()
RATIO, MONEY = T.DecimalType(18, 12), T.DecimalType(18, 2)

RANK_SCHEMA = T.StructType([
    T.StructField("EmployeeID", L, False), T.StructField("Date", D, False),
    T.StructField("gk_semester", L, False), T.StructField("MainLanguageID", L, False),
    T.StructField("AgeInMonth", I), T.StructField("AgeInWeeks", I),
    T.StructField("IsBelow2Months", I), T.StructField("NumOfCalls", L),
    T.StructField("NumOfContacted", L), T.StructField("NumOfReg", L),
    T.StructField("RegFromContacted", RATIO), T.StructField("RegFromCalls", RATIO),
    T.StructField("RankRegFromContacted", I), T.StructField("RankRegFromCalls", I),
])

KPI_SCHEMA = T.StructType([
    T.StructField("Date", D), T.StructField("RankDate", D),
    T.StructField("SemesterCategory", T.StringType()), T.StructField("LanguageName", T.StringType()),
    T.StructField("EmployeeID", L), T.StructField("EmployeeName", T.StringType()),
    T.StructField("Contacted", L), T.StructField("Acquisitions", L), T.StructField("Orders", L),
    T.StructField("ActualStatCRMCourseSOV", MONEY), T.StructField("StatSOVCRM", MONEY),
    T.StructField("UpsalesAmount", MONEY), T.StructField("Calls", L),
    T.StructField("RankRegFromContacted", I), T.StructField("RankRegFromCalls", I),
])

WATERMARK_SCHEMA = T.StructType([T.StructField("applied_at", T.TimestampType()),
                                 T.StructField("watermark", T.TimestampNTZType()),
                                 T.StructField("as_of", D)])


def store_root(spark: SparkSession, root: str) -> str:
    """Default folder for the stored tables of one warehouse: inside the session's shared
    checkpoint directory, keyed by the warehouse root so that two warehouses never mix.

    On a local master with no checkpoint directory set, a fresh one is created for the
    session; on a cluster the directory must be configured.
    """
    base = ensure_checkpoint_dir(spark)
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/reptier-store/{key}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory, set to a fresh local folder only on a local master."""
    configured = checkpoint_dir(spark)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="reptier-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint directory and cut its lineage.

    Used where one result feeds several writes or is read and rewritten in the same job;
    a lost executor then re-reads the checkpoint instead of recomputing the plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_replacing(df: DataFrame, path: str, partition_col: str,
                    sort_by: Iterable[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df``, one file set per partition value."""
    (df.repartition(partition_col).sortWithinPartitions(partition_col, *sort_by)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def write_partitions(df: DataFrame, path: str, partition_col: str, values: Iterable,
                     schema: T.StructType, sort_by: Iterable[str] = ()) -> None:
    """Replace the partitions ``values`` of the table at ``path`` with the rows of ``df``.

    Partitions outside ``values`` are left as they are. A value with no rows in ``df`` is
    overwritten with an empty partition, so a date that lost all its rows reads as empty. As the
    new files tell which values have rows, ``df`` is computed once and need not be materialised,
    unless it reads the table itself.
    """
    spark = df.sparkSession
    values = sorted(set(values))
    before = _files(spark, path, schema)
    (df.repartition(partition_col).sortWithinPartitions(partition_col, *sort_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    written = {file.rsplit("/", 2)[-2] for file in _files(spark, path, schema) - before}
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    for value in values:
        partition = f"{partition_col}={value.isoformat()}"
        if partition not in written:
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{partition}")


def _files(spark: SparkSession, path: str, schema: T.StructType) -> set[str]:
    """The data files of a stored table, none before it is first written. Every write names its own."""
    return set(spark.read.schema(schema).parquet(path).inputFiles()) if table_exists(spark, path) else set()


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema (a missing path is an error)."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def latest_watermark(spark: SparkSession, path: str) -> tuple[dt.datetime | None, dt.date | None]:
    """The greatest load time already applied and the latest day a run was made for; None when
    nothing was applied yet."""
    if not table_exists(spark, path):
        return None, None
    runs = spark.read.schema(WATERMARK_SCHEMA).parquet(path)
    return tuple(runs.agg(F.max("watermark"), F.max("as_of")).first())


def record_watermark(spark: SparkSession, path: str, watermark: dt.datetime | None, as_of: dt.date) -> None:
    """Append what a run applied; the history of runs is kept, the greatest values win."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(now, watermark, as_of)], WATERMARK_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(path)
