"""Streaming per-video comment sentiment.

Every micro-batch adds the comments whose ids the table doesn't hold yet, and
what they add to each video's totals.  Both go into partitions of that batch,
so a replayed batch replaces its own rows.  No comment is too late: a copy has
the publishing month of the first one, and only that month of the table is
searched for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.time import utc_date
from sluice.plans.sports import comments_table
from sluice.session import use_utc
from sluice.sources.tables import feed_schema
from sluice.streaming.incremental import batch_partition_sink, ingest_incremental, store_unseen


def add_comments(batch: DataFrame, batch_id: int, comments_path: str, totals_path: str) -> None:
    """Store a batch's unseen comments and their share of the video totals."""
    comments = comments_table(batch).withColumn("published_month", F.trunc(utc_date("published_at"), "month"))
    added = store_unseen(comments, batch_id, comments_path, ["comment_id"], "published_month")
    totals = added.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"), F.sum("sentiment_score").alias("sentiment_sum"),
        F.max("published_at").alias("last_comment_at"))
    batch_partition_sink(totals_path)(totals, batch_id)


def start_comment_totals(spark: SparkSession, source: str, comments_path: str, totals_path: str,
                         checkpoint_path: str, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream landed comment files (folder or glob) into comments and totals."""
    use_utc(spark)
    return ingest_incremental(
        spark, source, feed_schema("video_comments"), lambda df: df,
        lambda batch, batch_id: add_comments(batch, batch_id, comments_path, totals_path), checkpoint_path,
        processing_time=processing_time, max_files_per_trigger=max_files_per_trigger)


def read_video_sentiment(spark: SparkSession, totals_path: str) -> DataFrame:
    """Per video: comments, mean sentiment and latest comment time."""
    schema = "video_id string, comments long, sentiment_sum double, last_comment_at timestamp, load_batch long"
    return (spark.read.schema(schema).parquet(totals_path).groupBy("video_id")
            .agg(F.sum("comments").alias("comments"), F.sum("sentiment_sum").alias("sentiment_sum"),
                 F.max("last_comment_at").alias("last_comment_at"))
            .select("video_id", "comments", (F.col("sentiment_sum") / F.col("comments")).alias("mean_sentiment"),
                    "last_comment_at"))
