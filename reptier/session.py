"""Session settings the jobs rely on, and the shared folder for stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock, adaptive execution (runtime broadcast of
# small join sides, partition coalescing, skew splitting), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reptier", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name) \
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    conf = dict(RECOMMENDED_CONF)
    if master.startswith("local"):
        # On one machine the shuffle partitions already match the cores; merging small
        # shuffle outputs into fewer partitions would only leave cores idle.
        conf["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    for key, value in {**conf, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises if the session names none."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    return value.rstrip("/")
