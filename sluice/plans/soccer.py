"""Soccer: team season statistics and match results, with the questions on
form, late goals, formations and attack against defence.

Statistics keep real structs.  Per-minute and over/under objects, whose keys
vary, become arrays of records (an empty minute key becomes
``unknown_time``), and a minute band is looked up in that array by name.
Rankings and percentiles run over one row per team of a league season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.reshape import pick
from sluice.operators.windows import top_n_per_group

_SEGMENTS = "map<string, struct<total:bigint, percentage:string>>"
_UNDER_OVER = "map<string, struct<over:bigint, under:bigint>>"
_SIDE = (f"struct<total:struct<home:bigint, away:bigint, total:bigint>, average:struct<total:string>, "
         f"minute:{_SEGMENTS}, under_over:{_UNDER_OVER}>")
TEAM_STATS_PAYLOAD = (
    "response struct<form:string, league:struct<id:bigint, name:string, season:bigint>, "
    "team:struct<id:bigint, name:string>, fixtures:struct<played:struct<total:bigint>, wins:struct<total:bigint>, "
    "draws:struct<total:bigint>, loses:struct<total:bigint>>, "
    f"goals:struct<for:{_SIDE}, against:{_SIDE}>, clean_sheet:struct<total:bigint>, "
    "lineups:array<struct<formation:string, played:bigint>>, "
    f"cards:struct<yellow:{_SEGMENTS}, red:{_SEGMENTS}>>")
MATCHES_PAYLOAD = (
    "matches array<struct<id:bigint, status:string, competition:struct<name:string>, "
    "season:struct<startDate:string>, homeTeam:struct<name:string>, awayTeam:struct<name:string>, "
    "score:struct<fullTime:struct<home:bigint, away:bigint>>>>")


def segment_records(segments: Column) -> Column:
    """A minute (or card) object with varying keys as an array of records."""
    return F.transform(F.map_entries(segments), lambda e: F.struct(
        F.when(e["key"] == "", F.lit("unknown_time")).otherwise(e["key"]).alias("segment"),
        e["value"]["total"].alias("total"), e["value"]["percentage"].alias("percentage")))


def under_over_records(lines: Column) -> Column:
    return F.transform(F.map_entries(lines), lambda e: F.struct(
        e["key"].alias("line"), e["value"]["over"].alias("over_val"), e["value"]["under"].alias("under_val")))


def team_stats(raw: DataFrame) -> DataFrame:
    """One row per team season with nested statistics and segment arrays."""
    r = raw.select("payload.response.*")

    def side(name: str) -> Column:
        g = F.col(f"goals.{name}")
        return F.struct(g["total"].alias("total"), g["average"].alias("average"),
                        segment_records(g["minute"]).alias("minute_stats"),
                        under_over_records(g["under_over"]).alias("under_over_stats"))

    return r.select("form", "league", "team", "fixtures",
                    F.struct(side("for").alias("for"), side("against").alias("against")).alias("goals"),
                    "clean_sheet", "lineups",
                    F.struct(segment_records(F.col("cards.yellow")).alias("yellow_card_stats"),
                             segment_records(F.col("cards.red")).alias("red_card_stats")).alias("cards"))


def matches(raw: DataFrame) -> DataFrame:
    m = raw.select(F.explode("payload.matches").alias("m")).select("m.*")
    return m.select(F.col("id").alias("match_id"), "status", F.col("competition.name").alias("competition"),
                    F.try_to_date(F.col("season.startDate"), "yyyy-MM-dd").alias("season_start"),
                    F.col("homeTeam.name").alias("home_team"), F.col("awayTeam.name").alias("away_team"),
                    F.col("score.fullTime.home").alias("home_goals"), F.col("score.fullTime.away").alias("away_goals"))


def _season(stats: DataFrame, season: int, league: str) -> DataFrame:
    return stats.where((F.col("league.season") == season) & (F.col("league.name") == league))


def top_teams(stats: DataFrame, season: int, league: str, top: int = 5) -> DataFrame:
    played = F.col("fixtures.played.total")
    return (_season(stats, season, league)
            .select(F.col("team.name").alias("team_name"), F.col("fixtures.wins.total").alias("total_wins"),
                    played.alias("matches_played"),
                    F.round(F.try_divide(F.col("goals.for.total.total"), played), 2).alias("avg_goals_scored_per_game"),
                    F.round(F.try_divide(F.col("goals.against.total.total"), played), 2)
                    .alias("avg_goals_conceded_per_game"),
                    F.col("clean_sheet.total").alias("total_clean_sheets"))
            .orderBy(F.col("total_wins").desc_nulls_last(), "team_name").limit(top))


def late_goals_by_quartile(stats: DataFrame, season: int, league: str, band: str = "76-90") -> DataFrame:
    """Mean share of goals scored in a minute band for the top and bottom win quartiles."""
    teams = _season(stats, season, league).where((F.col("fixtures.played.total") > 0)
                                                 & (F.col("goals.for.total.total") > 0))
    late = pick(F.col("goals.for.minute_stats"), "segment", band, "total")
    q = F.ntile(4).over(Window.orderBy(F.col("fixtures.wins.total").desc(), F.col("team.name")))
    t = teams.select(F.col("team.name").alias("team_name"), late.alias("late"),
                     F.col("goals.for.total.total").alias("goals"), q.alias("win_quartile"))
    return (t.where(F.col("win_quartile").isin(1, 4)).groupBy("win_quartile")
            .agg(F.count("team_name").alias("number_of_teams_in_quartile"),
                 F.round(F.avg(F.try_divide(F.col("late"), F.col("goals")) * 100), 2)
                 .alias("avg_perc_goals_in_last_15_min"))
            .orderBy("win_quartile"))


def main_formation(stats: DataFrame, season: int, league: str, min_games: int = 10) -> DataFrame:
    """Each team's most-played formation (played at least ``min_games`` times), its share and the win rate."""
    teams = _season(stats, season, league)
    forms = teams.select(F.col("team.id").alias("team_id"), F.explode("lineups").alias("l")).select(
        "team_id", F.col("l.formation").alias("formation"), F.col("l.played").alias("played"))
    best = top_n_per_group(forms, ["team_id"], [F.col("played").desc(), F.col("formation")], 1)
    played = F.col("fixtures.played.total")
    return (teams.where(played > 0).select(F.col("team.id").alias("team_id"), F.col("team.name").alias("team_name"),
                                           played.alias("total_matches_played"),
                                           F.try_divide(F.col("fixtures.wins.total"), played)
                                           .alias("overall_win_percentage"))
            .join(best.where(F.col("played") >= min_games), "team_id")
            .select("team_name", F.col("formation").alias("most_played_formation"),
                    F.col("played").alias("games_with_most_played_formation"), "total_matches_played",
                    F.round(F.try_divide(F.col("played"), F.col("total_matches_played")) * 100, 2)
                    .alias("perc_games_with_main_formation"), "overall_win_percentage")
            .orderBy(F.col("overall_win_percentage").desc(), "team_name"))


def attack_vs_defence(stats: DataFrame, results: DataFrame, season: int, league: str,
                      season_start: str, season_end: str) -> DataFrame:
    """Goals in finished league matches where a strong-attacking home side (goals
    for at or above the league's 75th percentile) meets a strong-defending away
    side (goals against at or below the 25th).  Percentiles are exact and taken
    over one row per team."""
    teams = _season(stats, season, league).select(F.col("team.name").alias("team"),
                                                  F.col("goals.for.total.total").alias("gf"),
                                                  F.col("goals.against.total.total").alias("ga"))
    everything = Window.partitionBy()
    cats = (teams.withColumn("p75", F.percentile("gf", 0.75).over(everything))
            .withColumn("p25", F.percentile("ga", 0.25).over(everything)))
    attack = cats.where(F.col("gf") >= F.col("p75")).select(F.col("team").alias("home_team"))
    defence = cats.where(F.col("ga") <= F.col("p25")).select(F.col("team").alias("away_team"))
    m = (results.where((F.col("competition") == league) & (F.col("status") == "FINISHED")
                       & F.col("season_start").between(F.lit(season_start), F.lit(season_end)))
         .join(attack, "home_team", "left_semi").join(defence, "away_team", "left_semi"))
    return m.agg(F.count("match_id").alias("num_matches_considered"),
                 F.avg("home_goals").alias("avg_home_goals_strong_attack_vs_strong_defense"),
                 F.avg("away_goals").alias("avg_away_goals_strong_attack_vs_strong_defense"),
                 F.avg(F.col("home_goals") + F.col("away_goals")).alias("avg_total_goals_in_match"))


_PLAYER = ("struct<playerID:string, name:string, teamID:string, alias:string, firstName:string, "
           "lastName:string, nickname:string>")
_BOOKMAKER = ("struct<odds:string, overUnder:string, spread:string, available:boolean, isMainLine:boolean, "
              "lastUpdatedAt:string>")
_MARKET = (f"struct<oddID:string, opposingOddID:string, marketName:string, statID:string, statEntityID:string, "
           f"periodID:string, betTypeID:string, sideID:string, playerID:string, byBookmaker:map<string, {_BOOKMAKER}>>")
ODDS_PAYLOAD = (f"data array<struct<eventID:string, sportID:string, leagueID:string, type:string, "
                f"players:map<string, {_PLAYER}>, results:struct<game:map<string, map<string, double>>>, "
                f"odds:map<string, {_MARKET}>>>")


def match_odds(raw: DataFrame) -> DataFrame:
    """Events with their players, per-player game statistics and betting markets.

    Objects keyed by player or market id become arrays of records carrying the
    key; team aggregates (``home``, ``away``) stay apart from player statistics,
    and each market lists its bookmakers.  All of it is reshaped inside the row.
    """
    e = raw.select(F.explode("payload.data").alias("e")).select("e.*")
    game = F.col("results.game")
    players = F.transform(F.map_entries("players"), lambda p: F.struct(
        p["key"].alias("player_key"), *[p["value"][f].alias(f) for f in
                                        ("playerID", "name", "teamID", "alias", "firstName", "lastName", "nickname")]))
    player_stats = F.transform(F.map_entries(F.map_filter(game, lambda k, v: ~k.isin("home", "away"))),
                               lambda s: F.struct(s["key"].alias("player_key"), s["value"].alias("stats")))
    markets = F.transform(F.map_entries("odds"), lambda m: F.struct(
        m["key"].alias("market_key"),
        *[m["value"][f].alias(f) for f in ("oddID", "opposingOddID", "marketName", "statID", "statEntityID",
                                           "periodID", "betTypeID", "sideID", "playerID")],
        F.transform(F.map_entries(m["value"]["byBookmaker"]), lambda b: F.struct(
            b["key"].alias("bookmaker_name"), b["value"]["odds"].alias("odds"),
            b["value"]["overUnder"].alias("over_under_line"), b["value"]["spread"].alias("spread"),
            b["value"]["available"].alias("available"), b["value"]["isMainLine"].alias("is_main_line"),
            b["value"]["lastUpdatedAt"].alias("last_updated_at"))).alias("bookmakers")))
    return e.select("eventID", "sportID", "leagueID", "type", players.alias("event_players"),
                    F.struct(F.try_element_at(game, F.lit("home")).alias("home"),
                             F.try_element_at(game, F.lit("away")).alias("away")).alias("team_results"),
                    player_stats.alias("player_game_stats"), markets.alias("markets"))


def duel_win_rate(odds: DataFrame, league_id: str, won: str = "duels_won",
                  attempted: str = "duels_attempted") -> DataFrame:
    """Per team over a league's events: duels won over duels attempted, in percent.

    Each event's roster is matched to its player statistics on the player key
    within the event (an equi-join on (event, player)), then summed per team."""
    ev = odds.where(F.col("leagueID") == league_id)
    roster = ev.select("eventID", F.inline("event_players")).select("eventID", "player_key",
                                                                    F.col("teamID").alias("team"))
    stats = (ev.select("eventID", F.inline("player_game_stats"))
             .select("eventID", "player_key", F.try_element_at("stats", F.lit(won)).alias("w"),
                     F.try_element_at("stats", F.lit(attempted)).alias("a"))
             .where(F.col("w").isNotNull() & F.col("a").isNotNull()))
    per_team = (roster.join(stats, ["eventID", "player_key"]).groupBy("team")
                .agg(F.sum("w").alias("season_total_duels_won"), F.sum("a").alias("season_total_duels_attempted")))
    return (per_team.where(F.col("season_total_duels_attempted") > 0)
            .select(F.col("team").alias("team_name"), "season_total_duels_won", "season_total_duels_attempted",
                    F.round(F.col("season_total_duels_won") / F.col("season_total_duels_attempted") * 100, 2)
                    .alias("duel_win_percentage"))
            .orderBy(F.col("duel_win_percentage").desc(), "team_name"))
