"""Trailing-window sums for every snapshot Sunday in one pass over the facts.

A row dated ``d`` belongs to every snapshot Sunday ``S`` with ``S - window_days <= d <= S``.
Instead of re-reading the facts once per Sunday (or planning a range join, which Spark runs
as a nested loop), the facts are first summed per key and week bucket, which leaves at most
two rows per key and week (Sunday rows and the rest). Each bucket row is then fanned out to
the Sundays it feeds (10 or 11 of them with a 70-day window) and summed again per key and
Sunday, in the task that holds the key. The first sum combines map-side and leaves few rows of any
key, so a hot key costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reptier.functions.dates import is_sunday, week_start

def _week() -> Column:
    return F.expr("INTERVAL 7 DAYS")


def window_days_span(first_sunday: dt.date, last_sunday: dt.date,
                     window_days: int) -> tuple[dt.date, dt.date]:
    """Days whose rows can reach a snapshot in [first_sunday, last_sunday]."""
    return first_sunday - dt.timedelta(days=window_days), last_sunday


BUCKET_COLUMNS = ["_wk", "_sun"]


def _by_key(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All buckets of a key in one task, so that they are dealt to Sundays and summed there: what is
    shuffled are the buckets, not their copy for each Sunday. The number of tasks is fixed, because rows
    that are few before they are dealt out would be merged into too few tasks."""
    if not keys:
        return buckets
    return buckets.repartition(int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def week_buckets(df: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                 day: str) -> DataFrame:
    """Sum ``measures`` per key, week (Sunday start, ``_wk``) and is-Sunday flag (``_sun``).

    Buckets from separate batches of rows can be summed again with the same keys, which is
    how a stream keeps partial sums.
    """
    d = F.col(day)
    return df.groupBy(*keys, week_start(d).alias("_wk"), is_sunday(d).alias("_sun")).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()])


def fan_out(buckets: DataFrame, keys: Sequence[str], names: Sequence[str],
            first_sunday: dt.date, last_sunday: dt.date, window_days: int = 70,
            out_col: str = "Date") -> DataFrame:
    """Send each week bucket to the snapshot Sundays whose window holds it and sum there.

    A bucket of non-Sunday days of the week starting W feeds W + 7 .. W + window_days; the
    Sunday W itself also feeds W. ``window_days`` must be whole weeks.
    """
    if window_days % 7:
        raise ValueError("week buckets need a window of whole weeks")
    first = F.when(F.col("_sun"), F.col("_wk")).otherwise(F.date_add("_wk", 7))
    last = F.date_add("_wk", window_days)
    lo = F.greatest(first, F.lit(first_sunday))
    hi = F.least(last, F.lit(last_sunday))
    fanned = (_by_key(buckets, keys)
              .withColumn("_lo", lo).withColumn("_hi", hi)
              .where(F.col("_lo") <= F.col("_hi"))
              .select(F.explode(F.sequence("_lo", "_hi", _week())).alias(out_col), *keys, *names))
    return fanned.groupBy(out_col, *keys).agg(*[F.sum(n).alias(n) for n in names])


def trailing_sums(df: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                  day: str, first_sunday: dt.date, last_sunday: dt.date,
                  window_days: int = 70, out_col: str = "Date") -> DataFrame:
    """Sum ``measures`` over the trailing window of every snapshot Sunday.

    Returns one row per (Sunday, *keys) whose window holds at least one input row, with one
    column per measure. ``measures`` maps an output name to a per-row expression; rows are
    assumed to be filtered to the days that can matter (see :func:`window_days_span`).
    """
    if window_days % 7 == 0:
        buckets = week_buckets(df, keys, measures, day)
        return fan_out(buckets, keys, list(measures), first_sunday, last_sunday, window_days,
                       out_col)
    # Windows of odd length: bucket by day; the last Sunday is F1(d + window_days).
    d = F.col(day)
    names = list(measures)
    partial = df.groupBy(*keys, d.alias("_day")).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()])
    first = F.when(is_sunday("_day"), F.col("_day")).otherwise(F.date_add(week_start("_day"), 7))
    last = week_start(F.date_add("_day", window_days))
    fanned = (_by_key(partial, keys)
              .withColumn("_lo", F.greatest(first, F.lit(first_sunday)))
              .withColumn("_hi", F.least(last, F.lit(last_sunday)))
              .where(F.col("_lo") <= F.col("_hi"))
              .select(F.explode(F.sequence("_lo", "_hi", _week())).alias(out_col), *keys, *names))
    return fanned.groupBy(out_col, *keys).agg(*[F.sum(n).alias(n) for n in names])


def window_sums(buckets: DataFrame, keys: Sequence[str], names: Sequence[str], windows: dict[str, tuple[int, int, Column]],
                first_sunday: dt.date, last_sunday: dt.date) -> DataFrame:
    """Sum week buckets over several windows of every snapshot Sunday at once.

    A window (from, to, condition) holds the days S + from .. S + to of a Sunday S: -70, 0 is the
    trailing window, 1, 28 the four weeks after it. ``to`` must be whole weeks, and ``from`` whole weeks or a day
    after. The condition may name any column of the buckets and ``Date``, the Sunday. Returns one row per
    Sunday and key that any window holds: a flag named after each window, true where it holds a row, and
    ``<window>_<name>`` with its sums, 0 without rows.
    """
    # The days after a bucket's Sunday share their windows, so the Monday stands for them all.
    day = F.date_add("_wk", F.when(F.col("_sun"), 0).otherwise(1))
    reach = {w: (F.date_add(week_start(F.date_sub(day, to + 1)), 7), week_start(F.date_sub(day, start)))
             for w, (start, to, _) in windows.items()}
    lows, highs = zip(*reach.values())
    lo = F.greatest(F.least(*lows, F.lit(last_sunday)), F.lit(first_sunday))
    hi = F.least(F.greatest(*highs, F.lit(first_sunday)), F.lit(last_sunday))
    spread = _by_key(buckets, keys).withColumn("Date", F.explode(F.sequence(lo, hi, _week())))
    held = {w: F.col("Date").between(*reach[w]) & condition for w, (_, _, condition) in windows.items()}
    spread = spread.select("Date", *keys, *names, *[inside.alias(w) for w, inside in held.items()])
    return (spread.where(F.greatest(*windows) if len(windows) > 1 else F.col(*windows)).groupBy("Date", *keys).agg(
        *[F.bool_or(w).alias(w) for w in windows],
        *[F.coalesce(F.sum(F.when(F.col(w), F.col(n))), F.lit(0)).cast(buckets.schema[n].dataType).alias(f"{w}_{n}")
          for w in windows for n in names]))
