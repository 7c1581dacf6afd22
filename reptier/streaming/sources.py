"""Facts as file streams, dimensions and roster as static tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reptier.sources.warehouse import FACTS, SCHEMAS, Warehouse


class StreamingWarehouse(Warehouse):
    """A warehouse whose facts arrive as Parquet files under ``<landing>/<fact>/``.

    Files are taken in arrival order, ``max_files_per_trigger`` per fact and micro-batch;
    the dimensions and roster come from the static warehouse ``static``.
    """

    def __init__(self, static: Warehouse, landing: str, max_files_per_trigger: int | None = None):
        super().__init__(static.spark, static.root)
        self.static = static
        self.landing = landing.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    def table(self, name: str) -> DataFrame:
        if name not in FACTS:
            return self.static.table(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(f"{self.landing}/{name}")
