"""Session settings the jobs rely on.

Every job computes calendar fields in UTC, so the session time zone is pinned
to UTC.  Lineage is cut with ``DataFrame.checkpoint()`` into the shared folder
named by ``spark.checkpoint.dir``; a session that has none gets one only when
the caller passes a folder explicitly (tests do this with a fresh temporary
folder).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "sluice",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and hours are UTC everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the cluster's checkpoint folder, setting ``fallback`` only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints; raises when the session names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(configured)
    return configured
