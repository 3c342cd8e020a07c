"""Club seasons read key by key from their payloads, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pandas as pd
import pytest

from sluice.plans import clubs


def newest(tables: str) -> dict[tuple, tuple]:
    """League and object of the latest usable payload per club and season."""
    rows = pd.read_parquet(os.path.join(tables, "club_seasons.parquet")).sort_values("fetched_at")
    found = {}
    for row in rows.itertuples():
        try:
            value = json.loads(row.payload or "")
        except ValueError:
            continue
        value = value[0] if isinstance(value, list) and value else value
        if isinstance(value, dict):
            found[row.club_id, row.season] = row.league_id, value
    return found


def at(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segments_equal_plain_reading(spark, request, folder):
    tables = request.getfixturevalue(folder)
    paths = {"goals_for": ("goals", "for", "minute"), "goals_against": ("goals", "against", "minute"),
             "yellow": ("cards", "yellow"), "red": ("cards", "red")}
    want = [(*key, measure, segment or "unknown_time", value.get("total"), value.get("percentage"))
            for key, (_, data) in newest(tables).items() for measure, path in paths.items()
            for segment, value in (at(data, *path) if isinstance(at(data, *path), dict) else {}).items()
            if isinstance(value, dict)]
    got = [tuple(row) for row in clubs.club_season_segments(spark, tables).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_equal_plain_reading(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(row.club_id, row.season): row for row in clubs.club_season_profile(spark, tables).collect()}
    seasons = {key: value for key, value in newest(tables).items() if (at(value[1], "fixtures", "played", "total") or 0) > 0}
    assert got.keys() == seasons.keys()
    groups: dict[tuple, list] = {}
    for key, (league, data) in seasons.items():
        row, goals, played = got[key], at(data, "goals", "for", "total", "total"), at(data, "fixtures", "played", "total")
        late = at(data, "goals", "for", "minute", "76-90", "total")
        assert (row.played, row.wins, row.goals_for) == (played, at(data, "fixtures", "wins", "total"), goals)
        assert row.late_goal_pct == (None if late is None or not goals else pytest.approx(100 * late / goals, abs=0.0051))
        lineups = sorted((-one["played"], one["formation"]) for one in data.get("lineups") or [] if one.get("played"))
        games, formation = lineups[0] if lineups and lineups[0][0] <= -10 else (None, None)
        assert row.main_formation == formation
        assert row.main_formation_pct == (games and pytest.approx(-100 * games / played, abs=0.0051))
        wins = at(data, "fixtures", "wins", "total")
        groups.setdefault((league, key[1]), []).append((wins is None, -(wins or 0), key[0], row.win_quartile))
    for clubs_of_league in groups.values():
        quartiles = [one[3] for one in sorted(clubs_of_league)]
        size, larger = divmod(len(quartiles), 4)
        assert quartiles == [q for q in range(1, 5) for _ in range(size + (q <= larger))]


def test_new_segments_and_other_shapes(spark):
    payloads = ['{"goals": {"for": {"minute": {"121-135": {"total": 2}, "": {"total": null, "percentage": "1%"}, "x": 3}}}}',
                '[{"cards": {"yellow": [], "red": {"0-15": {"total": 1, "percentage": null}}}}, {"cards": 1}]',
                "[]", "[1]", "{} x", '{"cards"', None, "5"]
    raw = spark.createDataFrame([(str(i), 2024, "l", dt.datetime(2024, 6, 1), text) for i, text in enumerate(payloads)],
                                "club_id string, season bigint, league_id string, fetched_at timestamp, payload string")
    got = {tuple(row) for row in clubs.segment_table(clubs.usable_seasons(raw)).collect()}
    assert got == {("0", 2024, "goals_for", "121-135", 2, None), ("0", 2024, "goals_for", "unknown_time", None, "1%"),
                   ("1", 2024, "red", "0-15", 1, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quartile_styles_sum_up_the_profiles(spark, request, folder):
    tables = request.getfixturevalue(folder)
    groups: dict[tuple, list] = {}
    for row in clubs.club_season_profile(spark, tables).collect():
        groups.setdefault((row.season, row.win_quartile), []).append(row)
    got = clubs.win_quartile_styles(spark, tables).collect()
    assert len(got) == len(groups)
    for row in got:
        rows = groups[row.season, row.win_quartile]
        late = [one.late_goal_pct for one in rows if one.late_goal_pct is not None]
        scored = [one for one in rows if one.goals_for is not None]
        played = Counter(one.main_formation for one in rows if one.main_formation is not None)
        formation, number = min(played.items(), key=lambda kv: (-kv[1], kv[0]), default=(None, 0))
        assert (row.clubs, row.main_formation, row.formation_clubs) == (len(rows), formation, number)
        assert row.avg_late_goal_pct == (pytest.approx(sum(late) / len(late)) if late else None)
        assert row.goals_per_game == (pytest.approx(sum(one.goals_for for one in scored) / sum(one.played for one in scored))
                                      if scored else None)
