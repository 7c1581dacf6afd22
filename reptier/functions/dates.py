"""Week, month and tenure columns.

Weeks start on Sunday. A snapshot is a Sunday; its trailing window is the 71 days
``S - 70 .. S``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reptier import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(day: str | Column) -> Column:
    """The Sunday on or before a date (``dayofweek`` is 1 on Sunday)."""
    d = col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def is_sunday(day: str | Column) -> Column:
    return F.dayofweek(col(day)) == 1


def sunday_on_or_before(day: dt.date) -> dt.date:
    """Driver-side twin of :func:`week_start` for parameters (Python's Monday is 0)."""
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def snapshot_range(as_of: dt.date = config.AS_OF,
                   backfill_from: dt.date = config.BACKFILL_FROM) -> tuple[dt.date, dt.date]:
    """First and last snapshot Sunday for a run date."""
    return sunday_on_or_before(backfill_from), sunday_on_or_before(as_of)


def snapshot_calendar(spark: SparkSession, as_of: dt.date = config.AS_OF,
                      backfill_from: dt.date = config.BACKFILL_FROM) -> DataFrame:
    """One row per snapshot Sunday: ``Date``, ``window_from`` (S - 70) and ``window_to`` (S)."""
    first, last = snapshot_range(as_of, backfill_from)
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(first), F.lit(last),
                                         F.expr("INTERVAL 7 DAYS"))).alias("Date"))
            .select("Date",
                    F.date_sub("Date", config.WINDOW_DAYS).alias("window_from"),
                    F.col("Date").alias("window_to")))


def month_label(day: str | Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(col(day), "yyyy-MM")


def iso_day(day: str | Column) -> Column:
    """'YYYY-MM-DD' of a date."""
    return F.date_format(col(day), "yyyy-MM-dd")


def months_crossed(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from start to end: 12 * year difference + month difference."""
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def weeks_crossed(start: str | Column, end: str | Column) -> Column:
    """Sunday boundaries crossed from start to end; end is a Sunday, so the division is exact."""
    return F.floor(F.datediff(col(end), week_start(start)) / 7).cast("int")


def new_hire_flag(start: str | Column, end: str | Column, max_days: int = 60) -> Column:
    """1 when end - start is at most ``max_days`` days (negative included); 0 for a NULL start."""
    return F.when(F.datediff(col(end), col(start)) <= max_days, 1).otherwise(0).cast("int")
