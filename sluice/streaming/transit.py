"""Streaming load of landed transit feed files into the integrated table.

Each feed folder is a file stream with the feed's declared schema; the three
streams are conformed exactly like the batch job and unioned into one query.
Every micro-batch is written into its own ``load_batch`` partition with
dynamic overwrite, so a replayed batch rewrites only its own rows; with the
checkpointed file source each landed file is loaded once, also across a stop
and restart.  Files landed later may carry extra optional columns: restart
with them in ``extra_fields``; ``read_integrated`` merges file schemas, so
older rows read the new columns as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluice.functions.time import utc_date
from sluice.plans.transit import INTEGRATED_COLUMNS, conform_transit
from sluice.session import use_utc
from sluice.sources.sinks import read_evolving
from sluice.sources.tables import feed_schema

FEEDS = ("stop_predictions", "platform_minutes", "train_positions")


def _schema(feed: str, extra: str | None) -> StructType:
    schema = feed_schema(feed)
    for field in (StructType.fromDDL(extra).fields if extra else []):
        schema = schema.add(field)
    return schema


def feed_streams(spark: SparkSession, sources: Mapping[str, str],
                 extra_fields: Mapping[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """One file stream per feed; ``sources`` maps feed name to a folder or glob of landed files."""
    out = {}
    for feed in FEEDS:
        reader = spark.readStream.schema(_schema(feed, (extra_fields or {}).get(feed)))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        out[feed] = reader.parquet(sources[feed])
    return out


def write_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Write one micro-batch into its own ``load_batch`` partition (replay-safe)."""
    (batch.withColumn("load_batch", F.lit(batch_id).cast("bigint"))
     .withColumn("recorded_date", utc_date("recorded_at"))
     .hint("rebalance", F.col("recorded_date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch", "recorded_date").parquet(table_path))


def start_transit_load(spark: SparkSession, sources: Mapping[str, str], table_path: str,
                       checkpoint_path: str, extra_fields: Mapping[str, str] | None = None,
                       processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental load and return the running query.

    Without ``processing_time`` the query processes what has landed and stops
    (``availableNow``); with it, it keeps polling at that interval.
    """
    use_utc(spark)
    streams = feed_streams(spark, sources, extra_fields, max_files_per_trigger)
    extra_names = tuple(sorted({f.name for ddl in (extra_fields or {}).values()
                                for f in StructType.fromDDL(ddl).fields}))
    integrated = conform_transit(streams["stop_predictions"], streams["platform_minutes"],
                                 streams["train_positions"], passthrough=extra_names)
    writer = (integrated.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, bid: write_batch(df, bid, table_path)))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def read_integrated(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded integrated table, extra columns after the standard 15."""
    table = read_evolving(spark, table_path)
    extras = [c for c in table.columns
              if c not in INTEGRATED_COLUMNS and c not in ("load_batch", "recorded_date")]
    return table.select(*INTEGRATED_COLUMNS, *extras)
