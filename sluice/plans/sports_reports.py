"""Event-level sports-media reports built on the normalised tables.

Every report aggregates each side (videos, search interest, comments) to one
row per event or group before sides meet, so a fixture with many videos or a
video with a flood of comments never multiplies the rows of another side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import utc_date
from sluice.operators.windows import latest
from sluice.plans.sports import SportsTables, event_trends, event_videos, name_key


def _latest_metrics(metrics: DataFrame) -> DataFrame:
    return latest(metrics.select("video_id", "snapshot_date", "view_count", "like_count",
                                 "comment_count", "engagement_rate"), ["video_id"], "snapshot_date")


def team_videos(videos: DataFrame) -> DataFrame:
    """(team, video) pairs from each video's linked team ids."""
    return videos.select("video_id", F.explode("related_team_ids").alias("team_id"))


def regional_affinity(spark: SparkSession, base_dir: str, min_videos: int = 5,
                      home_markets: Mapping[str, str] | None = None) -> DataFrame:
    """Per team and region: the team's mean search interest there over that in
    its home market, beside its video reach.

    ``home_markets`` maps a team's country to the region code of its searches;
    a country that is a region code itself needs no entry.  Without a home
    market ``affinity_index`` is NULL; ``worldwide_index`` compares with the
    worldwide interest instead.

    Interest rows match a team when the keyword, trimmed and lower-cased,
    equals the team name.  An index is NULL when its base is 0 or missing.  Only teams linked to at least ``min_videos`` videos are
    kept; ``views_per_video`` uses each video's latest snapshot.
    """
    t = SportsTables(spark, base_dir)
    market = F.coalesce(*(F.when(F.col("country") == country, F.lit(code))
                          for country, code in (home_markets or {}).items()), F.col("country"))
    teams = t.teams.select("team_id", "team_name", market.alias("home_market"), name_key("team_name").alias("key"))
    interest = (t.trends.select(name_key("keyword").alias("key"), "geo", "interest_score")
                .join(teams, "key")
                .groupBy("team_id", "geo").agg(F.avg("interest_score").alias("mean_interest"),
                                               F.count(F.lit(1)).alias("interest_rows")))
    world = (interest.where(F.col("geo") == "")
             .select("team_id", F.col("mean_interest").alias("worldwide_interest")))
    home = (interest.join(teams.select("team_id", F.col("home_market").alias("geo")), ["team_id", "geo"])
            .select("team_id", F.col("mean_interest").alias("home_interest")))
    regional = interest.where(F.col("geo") != "").join(world, "team_id", "left").join(home, "team_id", "left")
    reach = (team_videos(t.videos).join(_latest_metrics(t.metrics), "video_id", "left")
             .groupBy("team_id").agg(F.count_distinct("video_id").alias("video_count"),
                                     F.sum(F.coalesce("view_count", F.lit(0))).alias("views")))
    kept = reach.where(F.col("video_count") >= min_videos)
    out = (regional.join(kept, "team_id").join(teams.drop("key"), "team_id")
           .select("team_id", "team_name", F.col("geo").alias("region"),
                   F.col("mean_interest").alias("regional_interest"), "interest_rows",
                   "home_market", "home_interest", "worldwide_interest",
                   F.try_divide("mean_interest", F.nullif("home_interest", F.lit(0.0))).alias("affinity_index"),
                   F.try_divide("mean_interest", F.nullif("worldwide_interest", F.lit(0.0))).alias("worldwide_index"),
                   "video_count", (F.col("views") / F.col("video_count")).alias("views_per_video")))
    rank = F.rank().over(Window.partitionBy("team_id")
                         .orderBy(F.col("regional_interest").desc_nulls_last(), F.col("region")))
    return out.withColumn("region_rank", rank)


def margin_band(margin: Column) -> Column:
    """Blowout for a margin of 3 or more, Close for 1 or less, else Competitive."""
    return (F.when(margin >= 3, F.lit("Blowout")).when(margin <= 1, F.lit("Close"))
            .otherwise(F.lit("Competitive")))


def match_result(home: Column, away: Column) -> Column:
    return (F.when(home > away, F.lit("Home Win")).when(away > home, F.lit("Away Win"))
            .otherwise(F.lit("Draw")))


def content_performance(spark: SparkSession, base_dir: str, min_videos: int = 5) -> DataFrame:
    """Video popularity and longevity by content type, margin band and result.

    Each video counts once per fixture its title names (fixtures with both
    scores).  On the video's latest snapshot: popularity is
    ``engagement_rate * log10(views + 1)`` and longevity the days from
    publication to that snapshot.  Groups with fewer than ``min_videos``
    distinct videos are dropped.
    """
    t = SportsTables(spark, base_dir)
    events = t.events.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "event_id",
        margin_band(F.abs(F.col("home_score") - F.col("away_score"))).alias("margin_band"),
        match_result(F.col("home_score"), F.col("away_score")).alias("result"))
    vids = (t.videos.select("video_id", "published_at", "content_type",
                            F.explode("related_event_ids").alias("event_id")).join(events, "event_id")
            .join(_latest_metrics(t.metrics), "video_id"))
    views = F.coalesce(F.col("view_count"), F.lit(0))
    scored = vids.select(
        "video_id", "content_type", "margin_band", "result", views.alias("views"),
        "engagement_rate",
        (F.col("engagement_rate") * F.log10(views + 1)).alias("popularity"),
        F.datediff("snapshot_date", utc_date("published_at")).alias("longevity_days"))
    return (scored.groupBy("content_type", "margin_band", "result")
            .agg(F.count_distinct("video_id").alias("video_count"),
                 F.avg("views").alias("avg_views"),
                 F.avg("engagement_rate").alias("avg_engagement_rate"),
                 F.avg("popularity").alias("avg_popularity"),
                 F.avg("longevity_days").alias("avg_longevity_days"))
            .where(F.col("video_count") >= min_videos))


DECAY_DAYS = (1, 3, 7, 14, 30)


def _decay(series: DataFrame, prefix: str) -> DataFrame:
    """Per event, from (event_id, day_offset, value) rows: values on days 0, 1,
    3, 7, 14 and 30, the whole daily series, and decay measured from the first
    observed day (``{prefix}_start_day``, 0 when the event day itself is
    observed).

    The half-life is the number of days after the event until the value is at
    most half of that of the event day (NULL when that is missing, not
    positive or never halves); the observed half-life counts from the start
    instead.  Retention is the value 7 days after the start over the
    start value.  The daily series holds at most one entry per day of the
    horizon, so everything is read from that short array after one grouping.
    """
    daily = F.col(f"{prefix}_daily")

    def on_day(day: Column) -> Column:
        return F.get(F.filter(daily, lambda x: x["day_offset"] == day), 0)["value"]

    start = F.get(daily, 0)
    start_day, start_value = start["day_offset"], start["value"]

    def halved(day: Column, value: Column) -> Column:
        return F.get(F.filter(daily, lambda x: (x["day_offset"] > day) & (value > 0)
                              & (x["value"] <= value / 2)), 0)["day_offset"] - day

    grouped = series.groupBy("event_id").agg(
        F.array_sort(F.collect_list(F.struct("day_offset", "value"))).alias(f"{prefix}_daily"))
    return grouped.select(
        "event_id",
        *[on_day(F.lit(d)).alias(f"{prefix}_day{d}") for d in (0, *DECAY_DAYS)],
        f"{prefix}_daily",
        start_day.alias(f"{prefix}_start_day"),
        halved(F.lit(0), on_day(F.lit(0))).alias(f"{prefix}_half_life_days"),
        halved(start_day, start_value).alias(f"{prefix}_observed_half_life_days"),
        F.try_divide(on_day(start_day + 7).cast("double"),
                     F.nullif(start_value.cast("double"), F.lit(0.0))).alias(f"{prefix}_retention_7d"))


def impact_decay(spark: SparkSession, base_dir: str, horizon: int = 30) -> DataFrame:
    """Per event: how daily video views and search interest fall off afterwards.

    Views are the daily view gains of the videos whose titles name the event
    (each video's first snapshot, which has no gain, left out), summed per day
    after the event (day 0 is the event date); interest is the
    mean score of the event's keywords on each day.  Each series reports its
    day-0 value, values on days 1, 3, 7, 14 and 30, the half-life in days,
    7-day retention and the whole daily series.
    """
    t = SportsTables(spark, base_dir)
    events = t.events.select("event_id", "event_name", "event_date")
    # A video's first snapshot has no earlier one to gain from; leave it out.
    first = F.min("snapshot_date").over(Window.partitionBy("video_id"))
    gains = (t.metrics.select("video_id", "snapshot_date", "daily_views", first.alias("first_snapshot"))
             .where(F.col("snapshot_date") > F.col("first_snapshot")).drop("first_snapshot"))
    # All sides grow with the feeds, so none is broadcast at any size.
    views = (event_videos(t.videos).select("event_id", "video_id")
             .join(events.hint("merge"), "event_id")
             .join(gains.hint("merge"), "video_id")
             .withColumn("day_offset", F.datediff("snapshot_date", "event_date"))
             .where(F.col("day_offset").between(0, horizon))
             .groupBy("event_id", "day_offset").agg(F.sum("daily_views").alias("value")))
    interest = (event_trends(t.events, t.trends, 0, horizon)
                .groupBy("event_id", "day_offset").agg(F.avg("interest_score").alias("value")))
    return (events.join(_decay(views, "views").hint("merge"), "event_id", "left")
            .join(_decay(interest, "interest").hint("merge"), "event_id", "left"))


def audience_sentiment(spark: SparkSession, base_dir: str, min_comments: int = 100,
                       days: int = 14, top_video_days: int = 10) -> DataFrame:
    """Per event: sentiment of comments on its videos over days 0..``days`` after it.

    Reports class counts (positive above 0.5, negative below -0.5), mean and
    quartiles of the score, the busiest video-days, and an
    emotion index ``log10(comments + 1) * (mean sentiment + 1)``; events with
    fewer than ``min_comments`` comments are dropped.  Comments are counted per
    video, day and score before they meet the events.
    """
    t = SportsTables(spark, base_dir)
    events = t.events.select("event_id", "event_name", "event_date")
    links = event_videos(t.videos).select("event_id", "video_id").join(events, "event_id").hint("merge")
    rows = (t.comments.groupBy("video_id", utc_date("published_at").alias("day"), "sentiment_score")
            .agg(F.count(F.lit(1)).alias("n")).join(links, "video_id")
            .withColumn("day_offset", F.datediff("day", "event_date"))
            .where(F.col("day_offset").between(0, days)))
    s, n = F.col("sentiment_score"), F.col("n")
    number = lambda which: F.coalesce(F.sum(F.when(which, n)), F.lit(0))
    mean = F.sum(s * n) / F.sum(n)
    per_event = rows.groupBy("event_id").agg(
        F.sum(n).alias("comment_count"), number(s > 0.5).alias("positive_comments"),
        number(s.between(-0.5, 0.5)).alias("neutral_comments"), number(s < -0.5).alias("negative_comments"),
        mean.alias("avg_sentiment"), F.percentile(s, [0.25, 0.75], n).alias("q"))
    video_days = rows.groupBy("event_id", "video_id", "day").agg(
        F.sum(n).alias("comments"), mean.alias("avg_sentiment"))
    ranked = video_days.withColumn("rn", F.row_number().over(
        Window.partitionBy("event_id").orderBy(F.col("comments").desc(), "video_id", "day")))
    top = (ranked.where(F.col("rn") <= top_video_days)
           .groupBy("event_id").agg(F.array_sort(F.collect_list(F.struct(
               "rn", "video_id", "day", "comments", "avg_sentiment"))).alias("top")))
    return (events.join(per_event.where(F.col("comment_count") >= min_comments), "event_id")
            .join(top, "event_id", "left")
            .select("event_id", "event_name", "event_date", "comment_count", "positive_comments",
                    "neutral_comments", "negative_comments", "avg_sentiment",
                    F.col("q")[0].alias("sentiment_25th"), F.col("q")[1].alias("sentiment_75th"),
                    (F.log10(F.col("comment_count") + 1) * (F.col("avg_sentiment") + 1))
                    .alias("emotion_index"),
                    F.transform("top", lambda x: x.dropFields("rn")).alias("top_video_days")))
