"""Load newly landed files incrementally: a checkpointed file stream, one
transform, one idempotent sink.

The file source records which files it has read in the checkpoint, so each
landed file is processed once across stops and restarts; the sink receives
the batch id and must write so that a replayed batch replaces its own
output (for example one partition per batch id).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sluice.sources.sinks import path_exists


def ingest_incremental(spark: SparkSession, path: str, schema: StructType | str,
                       transform: Callable[[DataFrame], DataFrame],
                       sink: Callable[[DataFrame, int], None], checkpoint_path: str,
                       file_format: str = "parquet", processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream over the files landed under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (transform(reader.load(path)).writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(sink))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def batch_partition_sink(table_path: str, partition_by: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A sink writing each batch into its own ``load_batch`` partition, so a
    replayed batch overwrites only what it wrote before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("load_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_batch", *partition_by).parquet(table_path))

    return write


def unseen(rows: DataFrame, batch_id: int, table_path: str, keys: Sequence[str], period: str) -> DataFrame:
    """One row for each key that no batch before ``batch_id`` has stored.

    Rows with equal keys must agree in ``period``, a partition column; only
    the periods of the batch are searched.  NULL keys equal NULL keys.
    """
    spark, fresh = rows.sparkSession, rows.dropDuplicates(list(keys))
    if not path_exists(spark, table_path):
        return fresh
    known = (stored_batches(spark, table_path, rows.schema).where(F.col("load_batch") < batch_id)
             .select(*(F.col(k).alias(f"__{k}") for k in (period, *keys))))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in (period, *keys)))
    return fresh.join(known, same, "left_anti")


def stored_batches(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """What ``batch_partition_sink`` has written, with the ``load_batch`` of each row."""
    return spark.read.schema(StructType([*schema.fields, StructField("load_batch", LongType())])).parquet(table_path)


def store_unseen(rows: DataFrame, batch_id: int, table_path: str, keys: Sequence[str], period: str) -> DataFrame:
    """Store one row for each key that no earlier batch has stored, and return
    the rows stored.

    The table itself is what the stream remembers, so no row is too late.  A
    replayed batch replaces its own rows.
    """
    batch_partition_sink(table_path, (period,))(unseen(rows, batch_id, table_path, keys, period), batch_id)
    return stored_batches(rows.sparkSession, table_path, rows.schema).where(F.col("load_batch") == batch_id)
