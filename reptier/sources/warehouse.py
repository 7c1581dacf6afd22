"""Warehouse tables read with fixed schemas.

Each fact and dimension is one Parquet dataset under a root folder, named after the table.
Reading with a declared schema (rather than inferring) makes a drifted file fail loudly and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
TS, D, MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, T.StructType] = {
    "rep_calls": _schema(
        ("CallID", L), ("Date", TS), ("gk_semester", L), ("MainLanguageID", L),
        ("EmployeeID", L), ("CallCounter", I), ("LoadedAt", TS)),
    "rep_leads": _schema(
        ("LeadID", L), ("Date", TS), ("gk_semester", L), ("MainLanguageID", L),
        ("SalePersonID", L), ("LeadActionID", L), ("LeadStatusID", L), ("LeadCounter", I),
        ("LoadedAt", TS)),
    "rep_orders": _schema(
        ("OrderID", L), ("Date", TS), ("gk_semester", L), ("MainLanguageID", L),
        ("EmployeeID", L), ("SubOrderTypeID", L), ("OrderCounter", I),
        ("ActualStatCRMCourseSOV", MONEY), ("StatSOVCRM", MONEY), ("LoadedAt", TS)),
    "rep_acquisitions": _schema(
        ("AcquisitionID", L), ("Date", TS), ("gk_semester", L), ("MainLanguageID", L),
        ("EmployeeID", L), ("FirstSubOrderTypeID", L), ("StudentCounter", I), ("LoadedAt", TS)),
    "rep_upsales": _schema(
        ("UpsaleID", L), ("Date", TS), ("gk_semester", L), ("MainLanguageID", L),
        ("EmployeeID", L), ("SubOrderTypeID", L), ("UpsalesAmount", MONEY), ("LoadedAt", TS)),
    "semester_dim": _schema(("gk_semester", L), ("Category", S)),
    "lead_status_dim": _schema(("LeadStatusID", L), ("IsQualityLead", S), ("LeadType", S)),
    "order_type_dim": _schema(("SubOrderTypeID", L), ("OrderTypeName", S)),
    "language_dim": _schema(("LanguageID", L), ("LanguageName", S)),
    "rep_dim": _schema(("EmployeeID", L), ("EmployeeName", S), ("StartWorkingDate", D)),
    "rep_roster": _schema(("EmployeeID", L), ("Date", D)),
}

FACTS = ("rep_calls", "rep_leads", "rep_orders", "rep_acquisitions", "rep_upsales")
# Row id and rep column of each fact.
ROW_ID = {
    "rep_calls": "CallID", "rep_leads": "LeadID", "rep_orders": "OrderID",
    "rep_acquisitions": "AcquisitionID", "rep_upsales": "UpsaleID",
}
REP_COLUMN = {
    "rep_calls": "EmployeeID", "rep_leads": "SalePersonID", "rep_orders": "EmployeeID",
    "rep_acquisitions": "EmployeeID", "rep_upsales": "EmployeeID",
}
# Dimensions whose size does not grow with the facts (a few hundred rows at most); joins
# broadcast them. rep_dim and rep_roster grow with the data and are left to the planner.
FIXED_DIMENSIONS = ("semester_dim", "lead_status_dim", "order_type_dim", "language_dim")


class Warehouse:
    """The warehouse tables under one root folder (``<root>/<table>.parquet``).

    ``loaded_until`` reads the facts as they stood at a past load time (rows with
    ``LoadedAt`` after it are not visible yet), which replays how the warehouse filled up.
    """

    def __init__(self, spark: SparkSession, root: str, loaded_until: dt.datetime | None = None,
                 layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loaded_until = loaded_until
        self.layout = layout

    def path(self, name: str) -> str:
        """Where a table lives; ``layout`` may name a folder of part files instead."""
        return self.layout.format(root=self.root, name=name)

    def read(self, name: str) -> DataFrame:
        return read_with_schema(self.spark, self.path(name), SCHEMAS[name])

    def table(self, name: str) -> DataFrame:
        df = self.read(name)
        if name in FIXED_DIMENSIONS:
            df = F.broadcast(df)
        if name in FACTS and self.loaded_until is not None:
            df = df.where(F.col("LoadedAt") <= moment(self.loaded_until))
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


# (application, path) of the tables whose columns were found complete.
_complete: set[tuple[str, str]] = set()


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files read with ``schema``; a table without one of its columns is an error, where Spark
    alone would return NULLs. As that means opening files, a path is looked into once per application."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _complete:
        missing = sorted(set(schema.names) - set(spark.read.parquet(path).columns))
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        _complete.add(key)
    return spark.read.schema(schema).parquet(path)


def moment(when: dt.datetime) -> Column:
    """A wall-clock time as it is written, whatever the time zone of the driver."""
    return F.lit(when.isoformat(sep=" ")).cast(TS)


def day_of(ts: str | Column = "Date") -> Column:
    """Calendar day of an activity timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def days_between(start: dt.date | None, end_exclusive: dt.date | None, ts: str = "Date") -> Column:
    """Rows whose calendar day lies in [start, end_exclusive), written on the raw timestamp.

    Comparing the timestamp itself (not its cast to a date) lets Parquet skip row groups.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= _midnight(start))
    if end_exclusive is not None:
        cond = cond & (F.col(ts) < _midnight(end_exclusive))
    return cond


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast(TS)


class CatalogWarehouse(Warehouse):
    """The warehouse tables registered in the session catalog (``<database>.<table>``, or
    bare names for temporary views). Columns are selected and cast to the fixed schemas,
    so a table with extra columns or wider types still feeds the jobs."""

    def __init__(self, spark: SparkSession, database: str | None = None,
                 loaded_until: dt.datetime | None = None):
        super().__init__(spark, database or "", loaded_until)
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.table(self.path(name))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in SCHEMAS[name].fields])
