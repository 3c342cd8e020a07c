"""Reply threads of comments, and the people who write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import strip_unicode
from sluice.operators.windows import latest
from sluice.session import checkpoint_dir, use_utc
from sluice.sources.tables import read_table


def reply_depths(comments: DataFrame) -> DataFrame:
    """``comments`` (one row per ``comment_id``) with the ``depth`` of each in
    its thread: 0 without a parent, 1 below an unknown one, NULL if its chain
    of parents never ends.

    Every round joins each open comment to the one it points at and takes over
    that one's depth or pointer, so pointers double in length: a chain of a
    million replies takes twenty rounds.
    """
    checkpoint_dir(comments.sparkSession)
    ids = comments.select(F.col("comment_id").alias("parent_id"), F.lit(True).alias("known"))
    depth = F.when(F.col("parent_id").isNull(), 0).when(F.col("known").isNull(), 1)
    state = (comments.join(ids, "parent_id", "left").withColumn("depth", depth)
             .select("comment_id", "depth", F.col("parent_id").alias("above"), F.lit(1).alias("steps")).checkpoint())
    reach, total = 1, state.count()
    while reach <= total and not state.where("depth is null").isEmpty():
        upper = state.select(F.col("comment_id").alias("above"), F.col("depth").alias("d"),
                             F.col("above").alias("next"), F.col("steps").alias("more"))
        opened = state.where("depth is null").join(upper, "above").select(
            "comment_id", (F.col("steps") + F.col("d")).alias("depth"), F.col("next").alias("above"),
            F.when(F.col("d").isNull(), F.col("steps") + F.col("more")).otherwise(F.col("steps")).alias("steps"))
        state = state.where("depth is not null").unionByName(opened).checkpoint()
        reach *= 2
    return comments.join(state.select("comment_id", "depth"), "comment_id")


def comment_reply_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video, its comments counted by how deep they stand in their reply
    thread, with the share of replies among all its comments."""
    use_utc(spark)
    comments = (read_table(spark, base_dir, "video_comments")
                .groupBy("comment_id").agg(F.min(F.struct("video_id", "parent_id")).alias("c"))
                .select("comment_id", "c.*"))
    counted = reply_depths(comments).groupBy("video_id", "depth").agg(
        F.count(F.lit(1)).alias("comments"), F.count("parent_id").alias("replies"))
    video = Window.partitionBy("video_id")
    return counted.select("video_id", "depth", "comments",
                          (F.sum("replies").over(video) / F.sum("comments").over(video)).alias("reply_share"))


def shared_audiences(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Pairs of channels that some people comment on both of, with the sizes of
    their audiences, the people shared and their part of all (Jaccard).

    A person is a platform and an author.  Each counts once per video, and then
    once per channel, before people meet.
    """
    people = comments.where(strip_unicode(F.col("author")) != "").select("video_id", "platform", "author").distinct()
    channels = latest(videos.select("video_id", "channel_id", "fetched_at"), ["video_id"], "fetched_at")
    audience = people.join(channels, "video_id").select("channel_id", "platform", "author").distinct()
    sizes = audience.groupBy("channel_id").agg(F.count("*").alias("size"))
    side = lambda df, letter: df.withColumnsRenamed({"channel_id": f"channel_{letter}", "size": f"audience_{letter}"})
    pairs = (side(audience, "a").join(side(audience, "b"), ["platform", "author"]).where("channel_a < channel_b")
             .groupBy("channel_a", "channel_b").agg(F.count("*").alias("shared")))
    return (pairs.join(side(sizes, "a"), "channel_a").join(side(sizes, "b"), "channel_b")
            .select("channel_a", "channel_b", "audience_a", "audience_b", "shared",
                    (F.col("shared") / (F.col("audience_a") + F.col("audience_b") - F.col("shared"))).alias("similarity")))


def channel_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which video channels share their audience, by the people who comment on both."""
    use_utc(spark)
    return shared_audiences(read_table(spark, base_dir, "videos"), read_table(spark, base_dir, "video_comments"))
