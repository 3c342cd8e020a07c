"""Streaming minutes board, one row per station, line, destination and minute.

Recent minutes are remembered in the stream's state, which a watermark keeps
small.  Rows further behind are looked up in the table, so they count however
late they land.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.time import utc_date
from sluice.session import use_utc
from sluice.sources.sinks import path_exists
from sluice.sources.tables import feed_schema
from sluice.streaming.incremental import batch_partition_sink, ingest_incremental, stored_batches, unseen

BOARD_KEY = ("station_code", "train_line", "destination_name", "recorded_minute")
BOARD_COLUMNS = (*BOARD_KEY, "prediction_id", "minutes_to_arrival", "recorded_at")


def _newest_minute(stored: DataFrame) -> dt.datetime | None:
    """The latest minute stored, read from its month alone."""
    month = stored.agg(F.max("recorded_month")).first()[0]
    return stored.where(F.col("recorded_month") == F.lit(month)).agg(F.max("recorded_minute")).first()[0]


def start_board_dedupe(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                       processing_time: str | None = None, max_files_per_trigger: int | None = None,
                       remember_minutes: int = 120) -> StreamingQuery:
    """Stream landed board files (folder or glob) into a deduplicated Parquet table.

    The state holds the keys of the last ``remember_minutes`` before the
    newest minute seen.  Spark drops rows behind its watermark from that
    state, so every row also passes beside it, and those behind the newest
    stored minute by more than that are compared with the table.  That line
    never lies before the watermark, and each row is judged on one side of it.
    """
    use_utc(spark)

    def by_minute(board: DataFrame) -> DataFrame:
        rows = (board.withColumn("recorded_minute", F.date_trunc("minute", "recorded_at")).select(*BOARD_COLUMNS)
                .withColumn("recorded_month", F.trunc(utc_date("recorded_at"), "month")))
        first = rows.withWatermark("recorded_minute", f"{remember_minutes} minutes").dropDuplicates(list(BOARD_KEY))
        return first.withColumn("is_first", F.lit(True)).unionByName(rows.withColumn("is_first", F.lit(False)))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows, newest = batch.drop("is_first"), None
        if path_exists(spark, table_path):
            earlier = stored_batches(batch.sparkSession, table_path, rows.schema).where(F.col("load_batch") < batch_id)
            newest = _newest_minute(earlier)
        is_late = F.lit(False) if newest is None else (
            F.col("recorded_minute") <= F.lit(newest) - F.make_dt_interval(mins=F.lit(remember_minutes)))
        fresh, late = (batch.where(side).drop("is_first") for side in (F.col("is_first") & ~is_late, ~F.col("is_first") & is_late))
        if not late.isEmpty():
            fresh = fresh.unionByName(unseen(late, batch_id, table_path, BOARD_KEY, "recorded_month"))
        batch_partition_sink(table_path, ("recorded_month",))(fresh, batch_id)
        batch.unpersist()

    return ingest_incremental(spark, source, feed_schema("platform_minutes"), by_minute, store, checkpoint_path,
                              processing_time=processing_time, max_files_per_trigger=max_files_per_trigger)


def read_board(spark: SparkSession, table_path: str) -> DataFrame:
    """The deduplicated board."""
    return spark.read.parquet(table_path).select(*BOARD_COLUMNS)
