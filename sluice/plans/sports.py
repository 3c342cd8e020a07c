"""Sports media: typed fixture, team, video, metric, comment and search tables.

Each normaliser takes a landed feed and returns one typed table; the
integration job links them (videos to the teams and fixtures their titles
name, search interest to the days around each fixture) and scores events.
Linking by name is done once per distinct name and joined on derived keys,
never by testing every video against every fixture.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import (
    clean_text, contains_any, first_rule, keyword_sentiment, letter_tokens, preview,
)
from sluice.functions.time import date_at_clock, duration_seconds, utc_date
from sluice.operators.joins import contains_join, explode_window
from sluice.operators.windows import equal_buckets, latest, previous_value, snapshot_delta, top_n_per_group
from sluice.session import use_utc
from sluice.sources.tables import read_table

# Content type of a video: the first rule whose words occur in its lower-cased
# title and description.  'preview' contains 'review', so previews class as analysis.
CONTENT_RULES = (
    ("highlight", ("highlight", "best moments")),
    ("full_game", ("full game", "full match", "complete")),
    ("interview", ("interview", "press", "conference")),
    ("analysis", ("analysis", "breakdown", "review")),
    ("preview", ("preview", "upcoming", "before")),
)

# Tag words that mark a tag as sport-related.
SPORT_TAG_WORDS = ("football", "soccer", "sport", "goal", "match", "league")


def name_key(col: Column | str) -> Column:
    """Trimmed, lower-cased name used to match names across feeds."""
    return F.lower(F.trim(col if isinstance(col, Column) else F.col(col)))


def _zero(c: str) -> Column:
    """A counter with NULL read as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def lenient_int(col: Column | str) -> Column:
    """Text trimmed of white space read as an integer; NULL when not an integer."""
    c = col if isinstance(col, Column) else F.col(col)
    t = F.btrim(c, F.lit(" \t\n\r\x0b\x0c"))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


# ---------------------------------------------------------------- normalisers

def sport_events_table(raw: DataFrame) -> DataFrame:
    """Newest fetch per event, event timestamp from date and clock text, integer scores."""
    newest = latest(raw, ["event_id"], "fetched_at")
    return newest.select(
        "event_id", "event_name", "event_date",
        date_at_clock(F.col("event_date"), F.col("event_time")).alias("event_timestamp"),
        "league_id", "league_name", "season", "home_team_id", "home_team_name",
        "away_team_id", "away_team_name",
        lenient_int("home_score").alias("home_score"), lenient_int("away_score").alias("away_score"),
        "status", "round")


def normalise_sport_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fixture table: one row per event from its newest fetch."""
    use_utc(spark)
    return sport_events_table(read_table(spark, base_dir, "sport_events"))


def teams_table(raw: DataFrame) -> DataFrame:
    """Typed team table; stadium capacity text such as ``45,000`` read as an integer."""
    capacity = F.regexp_replace(F.col("stadium_capacity"), ",", "")
    return raw.select(
        "team_id", "team_name", "short_name", "league_id", "league_name", "country", "stadium",
        F.when(F.trim(capacity).rlike(r"^[+-]?\d+$"), F.trim(capacity).try_cast("bigint"))
        .alias("stadium_capacity"),
        "founded").dropDuplicates(["team_id"])


def normalise_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed team table with numeric stadium capacity."""
    use_utc(spark)
    return teams_table(read_table(spark, base_dir, "sport_teams"))


def _distinct_sorted_or_null(arr: Column) -> Column:
    s = F.array_sort(F.array_distinct(arr))
    return F.when(F.size(s) > 0, s)


def videos_table(raw: DataFrame, events: DataFrame, teams: DataFrame) -> DataFrame:
    """Typed videos with duration, content type, sport tags and the teams and
    fixtures each title names.

    Linking: every distinct team name (from the team list and from fixtures)
    is matched once against the lower-cased titles with ``contains_join``.
    A title names a fixture when it names both its home and away team, so
    each video's matched names are paired up and equi-joined with fixtures on
    (home name, away name); the work per video grows with the handful of
    names in its title, not with how many fixtures a popular team plays.
    """
    newest = latest(raw, ["video_id"], "fetched_at")
    text = F.lower(F.concat_ws(" ", F.col("title"), F.coalesce(F.col("description"), F.lit(""))))
    base = newest.select(
        "video_id", "channel_id", "channel_title", "title", "description", "published_at", "tags",
        duration_seconds(F.col("duration")).alias("duration_seconds"),
        first_rule(text, CONTENT_RULES, "unknown").alias("content_type"),
        contains_any(F.col("tags"), SPORT_TAG_WORDS).alias("sport_tags"))

    names = (teams.select(name_key("team_name").alias("name"))
             .unionByName(events.select(F.explode(F.array(name_key("home_team_name"),
                                                           name_key("away_team_name"))).alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    titles = newest.select("video_id", F.lower(F.col("title")).alias("ltitle"))
    mentioned = (contains_join(titles, "ltitle", names, "name")
                 .groupBy("video_id").agg(F.collect_set("name").alias("names")))

    team_keys = teams.select("team_id", name_key("team_name").alias("name"))
    team_ids = (mentioned.select("video_id", F.explode("names").alias("name"))
                .join(team_keys, "name")
                .groupBy("video_id").agg(F.collect_set("team_id").alias("team_ids")))

    pairs = (mentioned.select("video_id", F.explode("names").alias("home"), "names")
             .select("video_id", "home", F.explode("names").alias("away")))
    fixture_keys = events.select("event_id", name_key("home_team_name").alias("home"),
                                 name_key("away_team_name").alias("away"))
    # fixtures and videos grow with the feeds, so neither side is broadcast at any size
    event_ids = (pairs.join(fixture_keys.hint("merge"), ["home", "away"])
                 .groupBy("video_id").agg(F.collect_set("event_id").alias("event_ids")))

    return (base.join(team_ids.hint("merge"), "video_id", "left").join(event_ids.hint("merge"), "video_id", "left")
            .select(*[c for c in base.columns],
                    _distinct_sorted_or_null(F.col("team_ids")).alias("related_team_ids"),
                    _distinct_sorted_or_null(F.col("event_ids")).alias("related_event_ids")))


def normalise_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed video table with duration, content type, sport tags and linked ids."""
    use_utc(spark)
    events = sport_events_table(read_table(spark, base_dir, "sport_events"))
    teams = teams_table(read_table(spark, base_dir, "sport_teams"))
    return videos_table(read_table(spark, base_dir, "videos"), events, teams)


def metrics_table(raw: DataFrame) -> DataFrame:
    """Daily counters (newest fetch per video and day), engagement and day-over-day change."""
    daily = latest(raw, ["video_id", "snapshot_date"], "fetched_at").drop("fetched_at")
    views = _zero("view_count")
    engagement = F.when(views == 0, F.lit(0.0)).otherwise(
        (_zero("like_count") + _zero("dislike_count") + _zero("comment_count")).cast("double")
        / views)
    keys, order = ["video_id"], ["snapshot_date"]
    return daily.select(
        "video_id", "snapshot_date", "view_count", "like_count", "dislike_count", "comment_count",
        engagement.alias("engagement_rate"),
        snapshot_delta("view_count", keys, order).alias("daily_views"),
        snapshot_delta("like_count", keys, order).alias("daily_likes"),
        snapshot_delta("comment_count", keys, order).alias("daily_comments"))


def video_metrics_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily video counters with engagement rate and change since the previous snapshot."""
    use_utc(spark)
    return metrics_table(read_table(spark, base_dir, "video_stats"))


def latest_snapshots(raw_stats: DataFrame) -> DataFrame:
    """Each video's newest statistics row (greatest fetch time)."""
    return latest(raw_stats, ["video_id"], "fetched_at")


def latest_video_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each video's newest statistics row."""
    use_utc(spark)
    return latest_snapshots(read_table(spark, base_dir, "video_stats"))


def comments_table(raw: DataFrame) -> DataFrame:
    """One row per comment with keyword sentiment; deleted forum authors become ``[deleted]``."""
    distinct = raw.dropDuplicates(["comment_id"])
    author = F.when((F.col("platform") == "forum") & F.col("author").isNull(),
                    F.lit("[deleted]")).otherwise(F.col("author"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return distinct.select(
        "comment_id", "video_id", "platform", author.alias("author"), text.alias("text"),
        "published_at", "like_count", "parent_id",
        keyword_sentiment(text).alias("sentiment_score"))


def comment_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments with a keyword sentiment score in [-1, 1]."""
    use_utc(spark)
    return comments_table(read_table(spark, base_dir, "video_comments"))


def trends_table(raw: DataFrame) -> DataFrame:
    """Search interest in long form: one row per request, day and keyword position.

    Partial days are skipped and re-polled (request, day) rows count once.
    Positions missing from either array, or with a NULL score, give no row.
    """
    final = raw.where(~F.coalesce("is_partial", F.lit(False))).dropDuplicates(["request_id", "date"])
    n = F.least(F.size("keywords"), F.size("scores"))
    pairs = F.transform(F.sequence(F.lit(0), n - 1),
                        lambda i: F.struct(i.alias("i"), F.col("keywords")[i].alias("k"),
                                           F.col("scores")[i].alias("s")))
    kept = F.filter(F.when(n > 0, pairs).otherwise(F.array()), lambda x: x["s"].isNotNull())
    return (final.select("request_id", "date", "geo", "fetched_at", F.explode(kept).alias("p"))
            .select("request_id", "date", F.col("p.i").cast("int").alias("keyword_index"),
                    F.col("p.k").alias("keyword"), "geo",
                    F.col("p.s").alias("interest_score"), "fetched_at"))


def search_interest_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search-interest requests as one row per keyword and final day."""
    use_utc(spark)
    return trends_table(read_table(spark, base_dir, "search_interest"))


# ------------------------------------------------------------ linked reports

def event_keys(events: DataFrame) -> DataFrame:
    """(event, name) pairs: the fixture name and both team names, trimmed and
    lower-cased, each once per event."""
    keys = F.array_distinct(F.array(name_key("event_name"), name_key("home_team_name"),
                                    name_key("away_team_name")))
    return (events.select("event_id", "event_date", F.explode(keys).alias("key"))
            .where(F.col("key").isNotNull()))


def event_trends(events: DataFrame, trends: DataFrame, lo: int = -7, hi: int = 7) -> DataFrame:
    """Trend rows dated within [lo, hi] days of each event whose keyword names it.

    Each event is repeated once per day of its window, so the match is an
    equi-join on (name, day) and a busy team name meets only the trend rows of
    the days around each of its fixtures.  A trend row joins an event at most
    once because the event's names are made distinct first.  Both sides grow
    with the feeds, and repeated or exploded rows take more room than Spark
    expects of them, so neither is broadcast at any size.
    """
    windowed = explode_window(event_keys(events), "event_date", lo, hi)
    t = trends.select("request_id", "keyword_index", F.col("date").alias("match_day"),
                      name_key("keyword").alias("key"), "interest_score")
    return windowed.join(t.hint("merge"), ["key", "match_day"]).select(
        "event_id", "event_date", "day_offset", F.col("match_day").alias("trend_date"),
        "request_id", "keyword_index", "interest_score")


def event_videos(videos: DataFrame) -> DataFrame:
    """(event, video) pairs from each video's linked event ids.

    A join never broadcasts them, nor what they are joined with: there are more
    of them than Spark expects of an exploded list.
    """
    return videos.select("video_id", "published_at",
                         F.explode("related_event_ids").alias("event_id")).hint("merge")


def integrated_events(events: DataFrame, videos: DataFrame, metrics: DataFrame,
                      trends: DataFrame) -> DataFrame:
    """Per event: linked video totals on latest snapshots, search interest
    within a week either side, and an engagement score.

    Both sides are aggregated to one row per event before they meet.
    """
    newest_metric = latest(metrics.select("video_id", "snapshot_date", "view_count",
                                          "like_count", "comment_count"),
                           ["video_id"], "snapshot_date")
    video_side = (event_videos(videos).join(newest_metric, "video_id")
                  .groupBy("event_id")
                  .agg(F.sum(_zero("view_count")).alias("total_video_views"),
                       F.sum(_zero("like_count")).alias("total_video_likes"),
                       F.sum(_zero("comment_count")).alias("total_video_comments"),
                       F.count(F.lit(1)).alias("video_count")))
    linked = event_trends(events, trends)
    score = F.col("interest_score")
    trend_side = linked.groupBy("event_id").agg(
        F.avg(F.when(F.col("day_offset") < 0, score)).alias("pre"),
        F.avg(F.when(F.col("day_offset") > 0, score)).alias("post"),
        F.max(score).alias("peak"),
        F.min(F.struct((-score).alias("neg"), F.col("trend_date").alias("d"))).alias("at_peak"))
    out = (events.join(video_side.hint("merge"), "event_id", "left")
           .join(trend_side.hint("merge"), "event_id", "left"))
    views = F.coalesce(F.col("total_video_views"), F.lit(0))
    count = F.coalesce(F.col("video_count"), F.lit(0))
    peak = F.coalesce(F.col("peak"), F.lit(0))
    engagement = F.when((count > 0) & (peak > 0),
                        0.5 * peak / 100.0 + 0.5 * F.log10(views + 1) / 6.0).otherwise(F.lit(0.0))
    return out.select(
        "event_id", "event_date", "event_name", "home_team_id", "away_team_id",
        views.cast("bigint").alias("total_video_views"),
        F.coalesce(F.col("total_video_likes"), F.lit(0)).cast("bigint").alias("total_video_likes"),
        F.coalesce(F.col("total_video_comments"), F.lit(0)).cast("bigint")
        .alias("total_video_comments"),
        count.cast("bigint").alias("video_count"),
        F.coalesce(F.col("pre"), F.lit(0.0)).alias("avg_search_interest_pre_event"),
        F.coalesce(F.col("post"), F.lit(0.0)).alias("avg_search_interest_post_event"),
        peak.cast("bigint").alias("peak_search_interest"),
        F.col("at_peak.d").alias("peak_search_date"),
        engagement.alias("engagement_score"))


class SportsTables:
    """The normalised sports tables of one run, each built on first use.

    Building the videos table measures the team-name dictionary (one small
    action), so reports that do not need videos do not pay for it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        use_utc(spark)
        self.spark = spark
        self.base_dir = base_dir

    def _raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def raw_events(self) -> DataFrame:
        return self._raw("sport_events")

    @cached_property
    def raw_teams(self) -> DataFrame:
        return self._raw("sport_teams")

    @cached_property
    def raw_videos(self) -> DataFrame:
        return self._raw("videos")

    @cached_property
    def raw_stats(self) -> DataFrame:
        return self._raw("video_stats")

    @cached_property
    def raw_comments(self) -> DataFrame:
        return self._raw("video_comments")

    @cached_property
    def raw_trends(self) -> DataFrame:
        return self._raw("search_interest")

    @cached_property
    def events(self) -> DataFrame:
        return sport_events_table(self.raw_events)

    @cached_property
    def teams(self) -> DataFrame:
        return teams_table(self.raw_teams)

    @cached_property
    def videos(self) -> DataFrame:
        return videos_table(self.raw_videos, self.events, self.teams)

    @cached_property
    def metrics(self) -> DataFrame:
        return metrics_table(self.raw_stats)

    @cached_property
    def comments(self) -> DataFrame:
        return comments_table(self.raw_comments)

    @cached_property
    def trends(self) -> DataFrame:
        return trends_table(self.raw_trends)


def integrated_events_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event: linked video totals, nearby search interest and an engagement score."""
    t = SportsTables(spark, base_dir)
    return integrated_events(t.events, t.videos, t.metrics, t.trends)


# Required fields of each normalised table, in the order errors list them.
REQUIRED_FIELDS = {
    "events": ("event_id", "event_name", "event_date"),
    "teams": ("team_id", "team_name"),
    "videos": ("video_id", "title"),
    "metrics": ("video_id", "snapshot_date"),
    "trends": ("keyword", "date", "interest_score"),
}


def _missing(df: DataFrame, field: str, empty_text_counts: bool) -> Column:
    c = F.col(field)
    is_text = df.schema[field].dataType.simpleString() == "string"
    if empty_text_counts and is_text:
        return c.isNull() | (c == "")
    return c.isNull()


def with_validation(df: DataFrame, source: str, record_key: Column) -> DataFrame:
    """Adds ``error`` (NULL when valid) naming every missing required field in order.

    A field is missing when NULL; for all but trends, empty text is missing too.
    """
    fields = REQUIRED_FIELDS[source]
    empty_counts = source != "trends"
    names = F.filter(F.array(*[F.when(_missing(df, f, empty_counts), F.lit(f)) for f in fields]),
                     lambda x: x.isNotNull())
    error = F.when(F.size(names) > 0,
                   F.concat(F.lit("Missing required fields: "), F.array_join(names, ", ")))
    return df.withColumn("source", F.lit(source)).withColumn("record_key", record_key) \
        .withColumn("error", error)


def validated_tables(t: SportsTables) -> dict[str, DataFrame]:
    """Every normalised table with ``source``, ``record_key`` and ``error`` columns."""
    return {
        "events": with_validation(t.events, "events", F.col("event_id")),
        "teams": with_validation(t.teams, "teams", F.col("team_id")),
        "videos": with_validation(t.videos, "videos", F.col("video_id")),
        "metrics": with_validation(t.metrics, "metrics", F.concat_ws(
            "|", F.col("video_id"), F.col("snapshot_date").cast("string"))),
        "trends": with_validation(t.trends, "trends", F.concat_ws(
            "|", F.col("request_id"), F.col("date").cast("string"),
            F.col("keyword_index").cast("string"))),
    }


def sports_validate_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected normalised records with the missing fields; valid rows are the rest."""
    frames = validated_tables(SportsTables(spark, base_dir))
    out = None
    for df in frames.values():
        rej = df.where(F.col("error").isNotNull()).select("source", "record_key", "error")
        out = rej if out is None else out.unionByName(rej)
    return out


EXPECTED_OUTPUT_COLUMNS = {
    "events": ("event_id", "event_name", "event_date", "event_timestamp", "league_id",
               "league_name", "season", "home_team_id", "home_team_name", "away_team_id",
               "away_team_name", "home_score", "away_score", "status", "round"),
    "teams": ("team_id", "team_name", "short_name", "league_id", "league_name", "country",
              "stadium", "stadium_capacity", "founded"),
    "videos": ("video_id", "channel_id", "channel_title", "title", "description", "published_at",
               "tags", "duration_seconds", "content_type", "sport_tags", "related_team_ids",
               "related_event_ids"),
    "metrics": ("video_id", "snapshot_date", "view_count", "like_count", "dislike_count",
                "comment_count", "engagement_rate", "daily_views", "daily_likes",
                "daily_comments"),
    "comments": ("comment_id", "video_id", "platform", "author", "text", "published_at",
                 "like_count", "parent_id", "sentiment_score"),
    "trends": ("request_id", "date", "keyword_index", "keyword", "geo", "interest_score",
               "fetched_at"),
}


#: The column that leads from a row of each feed to its rows in the output table.
AUDIT_KEYS = {"events": "event_id", "teams": "team_id", "videos": "video_id", "metrics": "video_id",
              "comments": "comment_id", "trends": "request_id"}


def audit(table: str, df: DataFrame, expected: tuple[str, ...], input_rows: DataFrame, key: str) -> DataFrame:
    """One row describing an output table: schema drift, NULL ids, emptiness
    and how many input rows left nothing in it.

    An input row is skipped when its ``key`` occurs in no output row, so rows
    that are merged or that make several output rows count as used.
    """
    missing = [c for c in expected if c not in df.columns]
    extra = [c for c in df.columns if c not in expected]
    id_cols = [c for c in df.columns if c.endswith("_id")]
    null_ids = F.count_if(F.lit(False)) if not id_cols else F.count_if(
        F.array_contains(F.array(*[F.col(c).isNull() for c in id_cols]), True))
    out_stats = df.agg(F.count(F.lit(1)).alias("output_rows"), null_ids.alias("null_id_rows"))
    used = df.select(key, F.lit(True).alias("__used")).distinct()
    in_stats = input_rows.select(key).join(used, key, "left").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("__used").isNull()).alias("skipped_rows"))
    # Both sides are single-row aggregates.
    return out_stats.crossJoin(in_stats).select(
        F.lit(table).alias("table_name"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
        "null_id_rows", "output_rows", (F.col("output_rows") == 0).alias("is_empty"),
        "input_rows", "skipped_rows")


def sports_output_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sports output table: missing and extra columns, NULL ids, emptiness, skipped rows."""
    t = SportsTables(spark, base_dir)
    pairs = {"events": (t.events, t.raw_events), "teams": (t.teams, t.raw_teams),
             "videos": (t.videos, t.raw_videos), "metrics": (t.metrics, t.raw_stats),
             "comments": (t.comments, t.raw_comments), "trends": (t.trends, t.raw_trends)}
    out = None
    for name, (df, raw) in pairs.items():
        row = audit(name, df, EXPECTED_OUTPUT_COLUMNS[name], raw, AUDIT_KEYS[name])
        out = row if out is None else out.unionByName(row)
    return out


def write_sports_tables(t: SportsTables, out_dir: str) -> None:
    """Write every normalised table, the integrated CSV and the rejects.

    Valid rows go to their tables (events partitioned by date, metrics by
    snapshot date); rejected rows go to ``rejects`` as JSON with their error.
    Every write replaces its folder, so a rerun gives the same outputs.
    """
    checked = validated_tables(t)
    layout = {"events": "event_date", "metrics": "snapshot_date", "teams": None,
              "videos": None, "trends": None}
    rejects = None
    for name, df in checked.items():
        valid = df.where(F.col("error").isNull()).drop("source", "record_key", "error")
        writer = valid.write.mode("overwrite")
        if layout[name]:
            writer = writer.partitionBy(layout[name])
        writer.parquet(os.path.join(out_dir, name))
        rej = df.where(F.col("error").isNotNull()).select(
            "source", "record_key", "error",
            F.to_json(F.struct(*[F.col(c) for c in df.columns
                                 if c not in ("source", "record_key", "error")])).alias("record"))
        rejects = rej if rejects is None else rejects.unionByName(rej)
    t.comments.write.mode("overwrite").parquet(os.path.join(out_dir, "comments"))
    rejects.write.mode("overwrite").json(os.path.join(out_dir, "rejects"))
    integrated = integrated_events(t.events, t.videos, t.metrics, t.trends)
    integrated.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "integrated"))


# ------------------------------------------------------- event-level reports

DEFAULT_SEASON_END = dt.date(2025, 6, 1)


def event_impact(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_SEASON_END,
                 days: int = 90, top: int = 50) -> DataFrame:
    """Recent events ranked by peak search interest, video reach and engagement."""
    t = SportsTables(spark, base_dir)
    events = t.events.where(F.col("event_date").between(
        F.date_sub(F.lit(as_of), days), F.lit(as_of)))
    linked = event_trends(events, t.trends)
    s = F.col("interest_score")
    search = linked.groupBy("event_id").agg(
        F.avg(F.when(F.col("day_offset") < 0, s)).alias("avg_pre_event_interest"),
        F.avg(F.when(F.col("day_offset") == 0, s)).alias("event_day_interest"),
        F.avg(F.when(F.col("day_offset") > 0, s)).alias("avg_post_event_interest"),
        F.max(s).alias("peak_interest_score"))
    newest_metric = latest(t.metrics.select("video_id", "snapshot_date", "view_count",
                                            "like_count", "comment_count", "engagement_rate"),
                           ["video_id"], "snapshot_date")
    vids = (event_videos(t.videos).join(events.select("event_id", "event_date"), "event_id")
            .where(F.datediff(utc_date("published_at"), F.col("event_date")).between(0, 7))
            .join(newest_metric, "video_id")
            .groupBy("event_id").agg(
                F.count(F.lit(1)).alias("video_count"), F.sum("view_count").alias("total_views"),
                F.sum("like_count").alias("total_likes"),
                F.sum("comment_count").alias("total_comments"),
                F.avg("engagement_rate").alias("avg_engagement_rate")))
    home, away = F.col("home_score"), F.col("away_score")
    winner = (F.when(home > away, F.col("home_team_name"))
              .when(away > home, F.col("away_team_name")).otherwise(F.lit("Draw")))
    scored = events.join(search, "event_id", "left").join(vids, "event_id", "left").select(
        "event_id", "event_name", "event_date",
        F.concat(home.cast("string"), F.lit("-"), away.cast("string")).alias("result"),
        winner.alias("winner"), "avg_pre_event_interest", "event_day_interest",
        "avg_post_event_interest", "peak_interest_score",
        F.coalesce(F.col("video_count"), F.lit(0)).cast("bigint").alias("video_count"),
        "total_views", "total_likes", "total_comments", "avg_engagement_rate",
        (F.col("peak_interest_score") / 100.0 * 0.5
         + F.log10(F.col("total_views") + 1) / 8.0 * 0.3
         + F.col("avg_engagement_rate") * 0.2).alias("event_impact_score"))
    return scored.orderBy(F.col("event_impact_score").desc_nulls_last(), "event_id").limit(top)


DEFAULT_FETCH_AS_OF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def trends_pending_keywords(spark: SparkSession, base_dir: str,
                            as_of: dt.datetime = DEFAULT_FETCH_AS_OF,
                            max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Team and fixture keywords with no search-interest fetch in ``max_age`` before ``as_of``."""
    use_utc(spark)
    raw = read_table(spark, base_dir, "sport_events")
    wanted = (raw.select(F.explode(F.array(name_key("home_team_name"), name_key("away_team_name"),
                                           name_key("event_name"))).alias("keyword"))
              .where(F.col("keyword").isNotNull()).distinct())
    trends = read_table(spark, base_dir, "search_interest")
    fresh = (trends.where((F.col("fetched_at") > F.lit(as_of - max_age))
                          & (F.col("fetched_at") <= F.lit(as_of)))
             .select(F.explode("keywords").alias("k"))
             .select(name_key("k").alias("keyword")).distinct())
    return wanted.join(fresh, "keyword", "left_anti")


def view_jumps(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Largest percent increases in views between consecutive snapshots of a video."""
    metrics = video_metrics_daily(spark, base_dir)
    prev = previous_value("view_count", ["video_id"], ["snapshot_date"])
    with_prev = metrics.withColumn("prev_views", prev)
    pct = F.when(F.col("prev_views") != 0,
                 (F.col("view_count") - F.col("prev_views")) * 100.0 / F.col("prev_views"))
    return (with_prev.withColumn("pct_change", pct).where(F.col("pct_change").isNotNull())
            .select("video_id", "snapshot_date", "view_count", "prev_views", "pct_change")
            .orderBy(F.col("pct_change").desc(), "video_id", "snapshot_date").limit(top))


def team_win_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams in four equal-sized buckets by wins in fixtures with both scores."""
    events = normalise_sport_events(spark, base_dir).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"),
                 (F.col("home_score") > F.col("away_score")).cast("int").alias("win")),
        F.struct(F.col("away_team_id").alias("team_id"),
                 (F.col("away_score") > F.col("home_score")).cast("int").alias("win")))
    per_team = (events.select(F.inline(sides))
                .groupBy("team_id").agg(F.count(F.lit(1)).alias("played"),
                                        F.sum("win").cast("bigint").alias("wins")))
    return per_team.withColumn(
        "win_quartile", equal_buckets(4, [F.col("wins").desc(), F.col("team_id")]))


def team_mentions_in_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct comments and videos per team whose name occurs in the comment text."""
    use_utc(spark)
    comments = (read_table(spark, base_dir, "video_comments")
                .dropDuplicates(["comment_id"])
                .where(F.col("text").isNotNull())
                .select("comment_id", "video_id", F.lower("text").alias("ltext")))
    teams = read_table(spark, base_dir, "sport_teams").select(
        "team_id", "team_name", F.lower("team_name").alias("lname"))
    hits = contains_join(comments, "ltext", teams, "lname")
    return hits.groupBy("team_id", "team_name").agg(
        F.count_distinct("comment_id").alias("mentions"),
        F.count_distinct("video_id").alias("videos"))


def description_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three meaningful lines of each video description."""
    use_utc(spark)
    newest = latest(read_table(spark, base_dir, "videos").select("video_id", "description",
                                                                  "fetched_at"),
                    ["video_id"], "fetched_at")
    return newest.select("video_id", preview(F.col("description")).alias("preview"))


def clean_comment_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment text without links or non-alphanumeric characters, lower-cased."""
    use_utc(spark)
    comments = read_table(spark, base_dir, "video_comments").dropDuplicates(["comment_id"])
    return comments.select("comment_id", clean_text(F.col("text")).alias("clean_text"))


def daily_comment_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct comments and their likes per video and UTC day."""
    use_utc(spark)
    comments = read_table(spark, base_dir, "video_comments").dropDuplicates(["comment_id"])
    return comments.groupBy("video_id", utc_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(F.coalesce(F.col("like_count"), F.lit(0))).cast("bigint").alias("likes"))


def _class_counts(score: Column) -> list[Column]:
    return [F.count_if(score > 0.5), F.count_if(score.between(-0.5, 0.5)), F.count_if(score < -0.5)]


def video_day_sentiment(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per video and comment day: volume, likes, sentiment mean, spread, quartiles, classes."""
    comments = comment_sentiment(spark, base_dir)
    s = F.col("sentiment_score")
    pos, neu, neg = _class_counts(s)
    q = F.percentile_approx(s, [0.25, 0.75], accuracy)
    return (comments.groupBy("video_id", utc_date("published_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.avg("like_count").alias("avg_comment_likes"),
                 F.avg(s).alias("avg_sentiment"),
                 F.stddev_samp(s).alias("sentiment_std_dev"),
                 q.alias("q"), pos.alias("positive_comments"),
                 neu.alias("neutral_comments"), neg.alias("negative_comments"))
            .select("video_id", "day", "comment_count", "avg_comment_likes", "avg_sentiment",
                    "sentiment_std_dev", F.col("q")[0].alias("sentiment_25th"),
                    F.col("q")[1].alias("sentiment_75th"), "positive_comments",
                    "neutral_comments", "negative_comments"))


def video_sentiment_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: comments in positive, neutral and negative classes, with percentages."""
    comments = comment_sentiment(spark, base_dir)
    s = F.col("sentiment_score")
    pos, neu, neg = _class_counts(s)
    counts = comments.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("total_comments"), pos.alias("positive"),
        neu.alias("neutral"), neg.alias("negative"))

    def pct(c: str) -> Column:
        return F.round(F.col(c) * 100.0 / F.col("total_comments"), 1)

    return counts.select(
        "video_id", "total_comments", "positive", "neutral", "negative",
        F.round(F.try_divide(F.col("positive").cast("double"), F.col("negative")), 2)
        .alias("positive_to_negative_ratio"),
        pct("positive").alias("positive_percentage"), pct("neutral").alias("neutral_percentage"),
        pct("negative").alias("negative_percentage"))


# Polarity of common opinion words, in [-1, 1]; a user passes their own
# lexicon to score other vocabularies.
DEFAULT_POLARITY = {
    "amazing": 0.6, "awesome": 1.0, "best": 1.0, "brilliant": 0.9, "excellent": 1.0,
    "fantastic": 0.4, "good": 0.7, "great": 0.8, "love": 0.5, "well": 0.2, "new": 0.1,
    "awful": -1.0, "bad": -0.7, "disappointing": -0.6, "hate": -0.8, "poor": -0.4,
    "terrible": -1.0, "worst": -1.0,
}


def polarity(text: Column, lexicon: dict[str, float]) -> Column:
    """Mean lexicon polarity of the letter tokens of ``text``; 0.0 when none is known.

    The lexicon is a map literal looked up inside each row, so scoring never
    shuffles; every occurrence of a known word counts.
    """
    lex = F.create_map(*[x for w, v in sorted(lexicon.items())
                         for x in (F.lit(w.lower()), F.lit(float(v)))])
    values = F.filter(F.transform(letter_tokens(text), lambda t: F.try_element_at(lex, t)),
                      lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values)).otherwise(F.lit(0.0))


def comment_polarity(spark: SparkSession, base_dir: str,
                     lexicon: dict[str, float] | None = None) -> DataFrame:
    """Mean lexicon polarity of each comment's words, in [-1, 1]."""
    use_utc(spark)
    comments = read_table(spark, base_dir, "video_comments").dropDuplicates(["comment_id"])
    return comments.select("comment_id",
                           polarity(F.col("text"), lexicon or DEFAULT_POLARITY).alias("polarity"))


# Landed shapes of the regional and related-query search responses.
REGIONAL_PAYLOAD = "region string, scores map<string, bigint>"
RELATED_PAYLOAD = ("map<string, struct<top:array<struct<query:string, value:string>>, "
                   "rising:array<struct<query:string, value:string>>>>")


def regional_interest(raw: DataFrame, day: dt.date) -> DataFrame:
    """Regional search interest in long form: one row per region and keyword
    with a score; rows without a region or a score are skipped."""
    rows = raw.select(F.col("payload.region").alias("region"), F.explode("payload.scores").alias("keyword", "s"))
    return (rows.where((F.col("region").isNotNull()) & (F.col("region") != "") & F.col("s").isNotNull())
            .select("keyword", "region", F.lit(day).alias("date"), F.col("s").alias("interest_score")))


def related_queries(raw: DataFrame, day: dt.date) -> DataFrame:
    """Top and rising related queries per keyword.  Rising values such as
    ``250%`` lose the percent sign; a value that is still not a number reads 0."""
    per_kw = raw.select(F.explode("payload").alias("main_keyword", "q"))
    top = per_kw.select("main_keyword", F.lit("top").alias("query_type"), F.explode("q.top").alias("r"))
    rising = per_kw.select("main_keyword", F.lit("rising").alias("query_type"), F.explode("q.rising").alias("r"))
    value = F.col("r.value")
    number = F.when(F.col("query_type") == "rising",
                    F.coalesce(F.regexp_replace(value, "%$", "").try_cast("bigint"), F.lit(0)))\
        .otherwise(value.try_cast("bigint"))
    both = top.unionByName(rising)
    return (both.where(F.col("r.query").isNotNull() & (F.col("r.query") != "") & value.isNotNull())
            .select("main_keyword", F.col("r.query").alias("related_query"), F.lit(day).alias("date"),
                    "query_type", number.alias("interest_value")))


def team_form_table(spark: SparkSession, base_dir: str, last: int = 5) -> DataFrame:
    """Per team and fixture with both scores: points (3 win, 1 draw, 0 loss) and
    goal difference, and their sums over the team's last ``last`` fixtures up to
    and including this one (by timestamp, then date, then event id).

    Fixtures are put in order within each team and year.  The last few of the
    years before are carried into each year, from a table of one row per team
    and year, so no team's whole history is sorted in one place.
    """
    events = normalise_sport_events(spark, base_dir).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    h, a = F.col("home_score"), F.col("away_score")
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), h.alias("gf"), a.alias("ga")),
        F.struct(F.col("away_team_id").alias("team_id"), a.alias("gf"), h.alias("ga")))
    points = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    game = ["event_date", "event_timestamp", "event_id", "points", "goal_difference"]  # sorts by time
    games = (events.select("event_id", "event_date", "event_timestamp", F.inline(sides))
             .withColumn("points", points.cast("bigint"))
             .withColumn("goal_difference", (F.col("gf") - F.col("ga")).cast("bigint"))
             .select("team_id", F.year("event_date").alias("year"), F.struct(*game).alias("game")))

    before = max(last - 1, 1)
    ends = (top_n_per_group(games, ["team_id", "year"], [F.desc("game")], before)
            .groupBy("team_id", "year").agg(F.array_sort(F.collect_list("game")).alias("games")))
    earlier = F.flatten(F.collect_list("games").over(Window.partitionBy("team_id").orderBy("year").rowsBetween(-before, -1)))
    carried = ends.withColumn("earlier", earlier).select(
        "team_id", "year", F.explode(F.slice(F.reverse("earlier"), 1, before)).alias("game"))
    w = Window.partitionBy("team_id", "year").orderBy("game").rowsBetween(-(last - 1), Window.currentRow)
    return (games.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
            .select("team_id", "year", "carried", "game", "game.*")
            .withColumn("form_points", F.sum("points").over(w))
            .withColumn("form_goal_difference", F.sum("goal_difference").over(w))
            .withColumn("form_games", F.count(F.lit(1)).over(w)).where("not carried")
            .select("team_id", "event_id", "event_date", "points", "goal_difference", "form_points",
                    "form_goal_difference", "form_games"))
