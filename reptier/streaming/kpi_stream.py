"""The daily KPI table kept current from streaming facts.

Every micro-batch sums its rows per daily key and stores those partial sums under its batch
id (``streaming.state``). A batch that is replayed after a failure overwrites its own
partition, so the partials hold every row exactly once; the checkpoint of the stream records
which files were taken, and periodic snapshots keep the number of files read bounded.
The KPI table is the sum of all partials per key, with all-zero groups dropped, joined to
names, ranks and roster exactly as the batch job does. Late rows of any age simply add to
their day's key, so no watermark or state store is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reptier import config
from reptier.plans import kpi as kpi_plans
from reptier.sources.warehouse import Warehouse
from reptier.streaming.sources import StreamingWarehouse
from reptier.streaming.state import PartialSums

PARTIAL_TYPES = {m: ("decimal(28,2)" if m in kpi_plans.MONEY_MEASURES else "bigint")
                 for m in kpi_plans.MEASURES}


def _state(spark, state_dir: str, compact_every: int = 20) -> PartialSums:
    schema = T.StructType(
        [T.StructField("Date", T.DateType()), T.StructField("gk_semester", T.LongType()),
         T.StructField("MainLanguageID", T.LongType()), T.StructField("EmployeeID", T.LongType())]
        + [T.StructField(m, T.DecimalType(28, 2) if t.startswith("decimal") else T.LongType())
           for m, t in PARTIAL_TYPES.items()])
    return PartialSums(spark, f"{state_dir}/sums", schema, kpi_plans.DAILY_KEY,
                       list(PARTIAL_TYPES), compact_every)


def _store_batch(state: PartialSums):
    def store(batch: DataFrame, batch_id: int) -> None:
        state.append(batch.groupBy(*kpi_plans.DAILY_KEY).agg(
            *[F.sum(m).cast(t).alias(m) for m, t in PARTIAL_TYPES.items()]), batch_id)
    return store


def start_kpi_stream(wh: Warehouse, landing: str, state_dir: str,
                     kpi_from: dt.date = config.KPI_FROM, as_of: dt.date = config.AS_OF,
                     max_files_per_trigger: int | None = 1, available_now: bool = True,
                     compact_every: int = 20) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once all landed files are taken."""
    source = StreamingWarehouse(wh, landing, max_files_per_trigger)
    rows = kpi_plans.daily_rows(source, kpi_from, as_of)
    state = _state(wh.spark, state_dir, compact_every)
    writer = (rows.writeStream.foreachBatch(_store_batch(state))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def kpi_from_stream(wh: Warehouse, state_dir: str, ranks: DataFrame) -> DataFrame:
    """The KPI table as the stream has built it so far."""
    partials = _state(wh.spark, state_dir).current()
    return kpi_plans.attach_context(kpi_plans.sum_daily(partials), wh, ranks)
