"""Readers of landed API responses: whole JSON documents, line-delimited JSON
and CSV, plus run bookkeeping (newest successful run, keys still to fetch).

Every reader takes a declared schema; inference is opt-in for CSV only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_payloads(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One row per landed JSON document (one file per response) under ``path``:
    the parsed ``payload`` (NULL when it does not parse), its raw text and the
    file it came from."""
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("raw"), F.col("_metadata.file_path").alias("source_file"))
    return raw.select(F.from_json("raw", schema).alias("payload"), "raw", "source_file")


def read_ndjson(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Line-delimited JSON with a declared schema; malformed lines give NULL fields."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Header CSV with quoted multi-line fields; the schema is inferred only when
    none is given."""
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def latest_snapshot(df: DataFrame, dataset: str = "dataset", run_ts: str = "run_ts",
                    ok: str = "ok") -> DataFrame:
    """Rows of each dataset's newest successful run.

    The newest run per dataset is a grouped maximum (one row per dataset) and
    is semi-joined back on (dataset, run time).
    """
    newest = df.where(F.col(ok)).groupBy(dataset).agg(F.max(run_ts).alias(run_ts))
    return df.where(F.col(ok)).join(newest, [dataset, run_ts], "left_semi")


def pending_keys(keys: DataFrame, landed: DataFrame, key: str, fetched_at: str,
                 as_of: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """Distinct keys with no payload fetched in the ``max_age`` before ``as_of``."""
    fresh = landed.where((F.col(fetched_at) > F.lit(as_of - max_age))
                         & (F.col(fetched_at) <= F.lit(as_of))).select(key).distinct()
    return keys.select(key).where(F.col(key).isNotNull()).distinct().join(fresh, key, "left_anti")
