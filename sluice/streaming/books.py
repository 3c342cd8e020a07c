"""Streaming merges of catalogue deliveries into the bestseller, volume and
edition tables.

Each micro-batch of deliveries is decoded and exploded into keyed candidates,
and writes the latest-published one per key as its own changes.  The tables
are these changes merged when they are read, and every so many batches once
for all.  A replayed batch or a redelivered message leaves them as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.books import (
    BESTSELLER_KEY, EDITION_KEY, VOLUME_KEY, bestseller_candidates, edition_candidates,
    quarantined, volume_candidates,
)
from sluice.session import use_utc
from sluice.sources.changes import compact_changes, read_merged, write_changes
from sluice.sources.tables import feed_schema
from sluice.streaming.envelopes import decode_envelopes

TABLES = {
    "bestsellers": (bestseller_candidates, BESTSELLER_KEY),
    "volumes": (volume_candidates, VOLUME_KEY),
    "editions": (edition_candidates, EDITION_KEY),
}
ORDER = ("publish_time", "message_id")


def merge_deliveries(spark: SparkSession, batch: DataFrame, root: str, batch_id: int,
                     tables: Sequence[str] = tuple(TABLES), quarantine: bool = True, compact_every: int = 100) -> None:
    """Merge one batch of deliveries into the named tables under ``root``, and
    with ``quarantine`` write what they can't take in to the table of that name.

    Every delivery is decoded once for all tables.  Tables and quarantine have
    a partition for each batch, which a replay replaces.  Every
    ``compact_every`` batches the changes before this one are merged.
    """
    decoded = decode_envelopes(batch).persist()
    try:
        if quarantine:
            (quarantined(decoded).withColumn("load_batch", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load_batch").parquet(f"{root.rstrip('/')}/quarantine"))
        for name in tables:
            candidates, keys = TABLES[name]
            path, rows = f"{root.rstrip('/')}/{name}", candidates(decoded)
            if batch_id and batch_id % compact_every == 0:
                compact_changes(spark, path, rows.schema, keys, ORDER, batch_id - 1, ["ingest_date"])
            write_changes(rows, path, batch_id, keys, ORDER)
    finally:
        decoded.unpersist()


def start_catalogue_merge(spark: SparkSession, source: str, root: str, checkpoint_path: str,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None,
                          tables: Sequence[str] = tuple(TABLES), quarantine: bool = True,
                          compact_every: int = 100) -> StreamingQuery:
    """Stream landed delivery files (folder or glob) into the named catalogue tables."""
    use_utc(spark)
    reader = spark.readStream.schema(feed_schema("book_messages"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: merge_deliveries(spark, df, root, batch_id, tables, quarantine, compact_every)))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def read_catalogue(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A merged catalogue table without its bookkeeping columns."""
    candidates, keys = TABLES[name]
    schema = candidates(spark.createDataFrame([], feed_schema("book_messages"))).schema
    table = read_merged(spark, f"{root.rstrip('/')}/{name}", schema, keys, ORDER)
    return table.select(*keys, *(c for c in table.columns if c not in keys and c not in ORDER))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and items that the tables under ``root`` have not taken in."""
    schema = ("message_id string, publish_time timestamp, subscription string, item_index int, error string, "
              "data string, load_batch long")
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/quarantine").drop("load_batch")
