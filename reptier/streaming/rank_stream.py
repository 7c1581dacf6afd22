"""The weekly rank table kept current from streaming leads, orders and calls.

Every micro-batch reduces its counted rows to weekly partial counts per key and stores them
under its batch id (a replayed batch overwrites its own partition). It then recomputes every
snapshot Sunday whose trailing window holds one of the batch's weeks, from the partial
counts of all batches, and replaces those Sundays in the rank table. Rows of any lateness
are applied: a row changes the 10 or 11 Sundays whose window holds its day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reptier import config
from reptier.functions import dates
from reptier.operators.trailing import window_days_span
from reptier.plans import ranking
from reptier.sources import tables
from reptier.sources.warehouse import Warehouse
from reptier.streaming.sources import StreamingWarehouse
from reptier.streaming.state import PartialSums

BUCKET_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()), T.StructField("Category", T.StringType()),
    T.StructField("MainLanguageID", T.LongType()), T.StructField("_wk", T.DateType()),
    T.StructField("_sun", T.BooleanType()), T.StructField("NumOfContacted", T.LongType()),
    T.StructField("NumOfReg", T.LongType()), T.StructField("NumOfCalls", T.LongType())])
MEASURES = ["NumOfContacted", "NumOfReg", "NumOfCalls"]


def _affected(buckets: DataFrame, first: dt.date, last: dt.date,
              window_days: int) -> list[dt.date]:
    """Snapshot Sundays reached by the batch's week buckets (bounded by the calendar)."""
    weeks = buckets.select("_wk", "_sun").distinct().collect()
    out = set()
    for wk, sun in weeks:
        s = wk if sun else wk + dt.timedelta(days=7)
        while s <= wk + dt.timedelta(days=window_days):
            if first <= s <= last:
                out.add(s)
            s += dt.timedelta(days=7)
    return sorted(out)


def _apply_batch(wh: Warehouse, state: PartialSums, table_path: str, as_of: dt.date,
                 window_days: int):
    first, last = dates.snapshot_range(as_of)

    def apply(batch: DataFrame, batch_id: int) -> None:
        buckets = tables.materialise(ranking.rank_buckets(batch))
        state.append(buckets, batch_id)
        sundays = _affected(buckets, first, last, window_days)
        if not sundays:
            return
        everything = state.current()
        counts = ranking.counts_from_buckets(everything, sundays[0], sundays[-1], window_days) \
            .where(F.col("Date").isin(sundays))
        ranks = ranking.to_rank_table(ranking.rank_keys(ranking.rostered_from_counts(wh, counts)))
        ranks = tables.materialise(ranks.where(F.col("MainLanguageID").isNotNull()))
        tables.write_partitions(ranks, table_path, "Date", sundays, tables.RANK_SCHEMA,
                                ["gk_semester", "MainLanguageID", "RankRegFromCalls", "EmployeeID"])
    return apply


def start_rank_stream(wh: Warehouse, landing: str, state_dir: str, table_path: str,
                      as_of: dt.date = config.AS_OF, window_days: int = config.WINDOW_DAYS,
                      max_files_per_trigger: int | None = 1, available_now: bool = True,
                      compact_every: int = 20) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once all landed files are taken."""
    source = StreamingWarehouse(wh, landing, max_files_per_trigger)
    state = PartialSums(wh.spark, f"{state_dir}/buckets", BUCKET_SCHEMA,
                        [f.name for f in BUCKET_SCHEMA.fields if f.name not in MEASURES],
                        MEASURES, compact_every)
    first, last = dates.snapshot_range(as_of)
    lo, hi = window_days_span(first, last, window_days)
    rows = ranking.counted_rows(source, lo, hi)
    writer = (rows.writeStream
              .foreachBatch(_apply_batch(wh, state, table_path, as_of, window_days))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def rank_table(spark, table_path: str) -> DataFrame:
    """The rank table the stream maintains."""
    return tables.read_table(spark, table_path, tables.RANK_SCHEMA)
