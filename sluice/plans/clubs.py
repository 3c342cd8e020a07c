"""Club seasons from payloads whose objects have varying keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.reshape import is_object, object_records
from sluice.operators.windows import latest
from sluice.session import use_utc
from sluice.sources.tables import read_table
from sluice.streaming.envelopes import is_json

#: The objects keyed by match segment, by measure.
SEGMENTS = {"goals_for": "$.goals.for.minute", "goals_against": "$.goals.against.minute",
            "yellow": "$.cards.yellow", "red": "$.cards.red"}


def usable_seasons(raw: DataFrame) -> DataFrame:
    """The latest usable fetch of each club season, with its object as ``season_data``.

    A payload is usable when its whole text is a JSON object, or a list that
    starts with one.
    """
    # a repeated key is valid JSON; its last value counts
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.when(is_json(F.col("payload")), F.try_parse_json("payload"))
    first = F.try_variant_get("__parsed", "$[0]", "variant")
    read = raw.withColumn("__parsed", parsed).withColumn(
        "season_data", F.when(is_object(F.col("__parsed")), F.col("__parsed")).otherwise(first))
    usable = read.where(is_object(F.col("season_data"))).select("club_id", "season", "league_id", "fetched_at", "payload")
    newest = latest(usable, ["club_id", "season"], "fetched_at").withColumn("__parsed", F.parse_json("payload"))
    return newest.select("club_id", "season", "league_id", F.when(is_object(F.col("__parsed")), F.col("__parsed"))
                         .otherwise(F.try_variant_get("__parsed", "$[0]", "variant")).alias("season_data"))


def _number(path: str, value: str = "season_data") -> Column:
    return F.try_variant_get(value, path, "bigint")


def segment_table(seasons: DataFrame) -> DataFrame:
    """One row per club season, measure and match segment that its payload names."""
    objects = F.array(*(F.struct(F.lit(measure).alias("measure"), F.try_variant_get("season_data", path, "variant").alias("found"))
                        for measure, path in SEGMENTS.items()))
    records = object_records(seasons.select("club_id", "season", F.inline(objects)), "found", ["club_id", "season", "measure"])
    return records.where(is_object(F.col("value"))).select(
        "club_id", "season", "measure", F.when(F.col("key") == "", F.lit("unknown_time")).otherwise(F.col("key")).alias("segment"),
        _number("$.total", "value").alias("total"), F.try_variant_get("value", "$.percentage", "string").alias("percentage"))


def club_season_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals and cards of each club season by match segment."""
    use_utc(spark)
    return segment_table(usable_seasons(read_table(spark, base_dir, "club_seasons")))


def club_season_profile(spark: SparkSession, base_dir: str, late: str = "76-90", min_games: int = 10) -> DataFrame:
    """Results of each club season, its quarter of the league by wins, its share
    of goals in the segment ``late``, and its main formation if the club played
    it in ``min_games`` or more."""
    use_utc(spark)
    lineups = F.try_variant_get("season_data", "$.lineups", "array<struct<formation:string,played:bigint>>")
    most = F.array_min(F.transform(F.filter(lineups, lambda one: one["played"].isNotNull()), lambda one: F.struct(
        (-one["played"]).alias("order"), one["formation"].alias("formation"), one["played"].alias("played"))))
    seasons = usable_seasons(read_table(spark, base_dir, "club_seasons")).select(
        "club_id", "season", "league_id", _number("$.fixtures.played.total").alias("played"),
        _number("$.fixtures.wins.total").alias("wins"), _number("$.goals.for.total.total").alias("goals_for"),
        _number(f"$.goals.for.minute['{late}'].total").alias("late"), most.alias("main")).where("played > 0")
    quarter = F.ntile(4).over(Window.partitionBy("league_id", "season").orderBy(F.desc_nulls_last("wins"), "club_id"))
    percent = lambda part, whole: F.round(F.try_divide(100 * part, whole), 2)
    main = F.when(F.col("main.played") >= min_games, F.col("main"))
    return seasons.select("club_id", "season", "league_id", "played", "wins", "goals_for", quarter.alias("win_quartile"),
                          percent(F.col("late"), F.col("goals_for")).alias("late_goal_pct"),
                          main["formation"].alias("main_formation"), percent(main["played"], F.col("played")).alias("main_formation_pct"))


def quartile_styles(profiles: DataFrame) -> DataFrame:
    """Late goals, scoring rate and favourite formation of each win quartile of
    a season, over all leagues; of equally common formations the smaller text."""
    scored = F.when(F.col("goals_for").isNotNull(), F.col("played"))
    by_formation = profiles.groupBy("season", "win_quartile", "main_formation").agg(
        F.count("*").alias("clubs"), F.sum("late_goal_pct").alias("late"), F.count("late_goal_pct").alias("late_clubs"),
        F.sum("goals_for").alias("goals"), F.sum(scored).alias("games"))
    favourite = F.min(F.when(F.col("main_formation").isNotNull(), F.struct((-F.col("clubs")).alias("order"), "main_formation")))
    return (by_formation.groupBy("season", "win_quartile")
            .agg(F.sum("clubs").alias("clubs"), F.try_divide(F.sum("late"), F.sum("late_clubs")).alias("avg_late_goal_pct"),
                 F.try_divide(F.sum("goals"), F.sum("games")).alias("goals_per_game"), favourite.alias("main"))
            .select("season", "win_quartile", "clubs", "avg_late_goal_pct", "goals_per_game", "main.main_formation",
                    F.coalesce(-F.col("main.order"), F.lit(0)).alias("formation_clubs")))


def win_quartile_styles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strong and weak clubs differ in a season."""
    return quartile_styles(club_season_profile(spark, base_dir))
