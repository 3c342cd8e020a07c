"""Tables kept as changes: each batch writes its own rows, readers merge them.

Per key the row greatest by an order counts, whichever batch brought it.  So
batches may come late, twice or in any order, and none reads the table.

``changes`` holds the rows of each batch; ``merged/vNNNNNN`` holds all rows up
to that batch.  Readers take the newest complete one of these and the changes
after it.  What is merged stays for readers that have begun on it, and may be
removed by whoever keeps the storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluice.sources.sinks import complete_versions, merge_latest, overwrite_partitions, path_exists


def write_changes(rows: DataFrame, root: str, batch_id: int, keys: Sequence[str], order: Sequence[str],
                  partition_by: Sequence[str] = ()) -> None:
    """Write what a batch brings, one row per key.  A replay replaces its own rows."""
    changed = merge_latest(None, rows, keys, order).withColumn("load_batch", F.lit(batch_id).cast("bigint"))
    overwrite_partitions(changed, f"{root.rstrip('/')}/changes", ["load_batch", *partition_by])


def read_merged(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], order: Sequence[str],
                through: int | None = None) -> DataFrame:
    """The table with one row per key, after the batch ``through`` or the last one.

    Filters on keys reach the files; partitions without a match aren't read.
    """
    root, after = root.rstrip("/"), -1
    rows = spark.createDataFrame([], schema)
    versions = [v for v in complete_versions(spark, f"{root}/merged") if through is None or v <= through]
    if versions:
        after = versions[-1]
        rows = spark.read.schema(schema).parquet(f"{root}/merged/v{after:06d}")
    if path_exists(spark, f"{root}/changes"):
        changes = (spark.read.schema(StructType([*schema.fields, StructField("load_batch", LongType())]))
                   .parquet(f"{root}/changes").where(F.col("load_batch") > after))
        if through is not None:
            changes = changes.where(F.col("load_batch") <= through)
        rows = rows.unionByName(changes.drop("load_batch"))
    return merge_latest(None, rows, keys, order).select(*schema.names)


def compact_changes(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], order: Sequence[str],
                    through: int, partition_by: Sequence[str] = ()) -> None:
    """Merge all changes up to the batch ``through``, which must be complete, so
    that readers find them in one place.  Does nothing if that has been done."""
    if through not in complete_versions(spark, f"{root.rstrip('/')}/merged"):
        merged = read_merged(spark, root, schema, keys, order, through)
        if partition_by:
            merged = merged.hint("rebalance", *map(F.col, partition_by))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/merged/v{through:06d}"))
