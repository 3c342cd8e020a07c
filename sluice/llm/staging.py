"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a shared Parquet table and read that instead.

    The table outlives lost executors, and later steps read only the columns
    they need.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
