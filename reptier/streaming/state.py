"""Partial sums kept by a stream, with periodic compaction.

Each micro-batch writes its sums under ``partials/batch_id=<id>``; replaying a batch after a
failure overwrites the same partition, so every row is counted exactly once. Every
``compact_every`` batches the sums so far are folded into one snapshot written to a new
folder ``snapshots/upto=<id>``. Reads take the newest complete snapshot plus the batches after
it, so the number of files read stays bounded however long the stream runs. Older folders
are kept; removing them is left to the table owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PartialSums:
    def __init__(self, spark: SparkSession, state_dir: str, schema: T.StructType,
                 keys: Sequence[str], measures: Sequence[str], compact_every: int = 20):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.measures = list(measures)
        self.compact_every = compact_every

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _snapshot(self) -> int | None:
        """Batch id of the newest snapshot whose write completed."""
        root, fs = self._fs(f"{self.dir}/snapshots")
        if not fs.exists(root):
            return None
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(
                    self._fs(f"{status.getPath().toString()}/_SUCCESS")[0]):
                done.append(int(name.split("=", 1)[1]))
        return max(done) if done else None

    def append(self, sums: DataFrame, batch_id: int) -> None:
        """Store one batch's sums (idempotent per batch id) and compact when due."""
        (sums.select(*self.schema.names).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.dir}/partials"))
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            folded = self.current().groupBy(*self.keys).agg(
                *[F.sum(m).cast(self.schema[m].dataType).alias(m) for m in self.measures])
            folded.write.mode("overwrite").parquet(f"{self.dir}/snapshots/upto={batch_id}")

    def current(self) -> DataFrame:
        """All sums so far: the newest snapshot and the batches after it (not yet summed)."""
        partial_schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        partials = self.spark.read.schema(partial_schema).parquet(f"{self.dir}/partials")
        upto = self._snapshot()
        if upto is None:
            return partials.drop("batch_id")
        snapshot = self.spark.read.schema(self.schema).parquet(f"{self.dir}/snapshots/upto={upto}")
        return snapshot.unionByName(partials.where(F.col("batch_id") > upto).drop("batch_id"))
