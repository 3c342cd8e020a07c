"""Hazards with addresses and weather against every pair of rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from compare import assert_same, duck_connection, smallest_reachable
from sluice.plans import hazards, hazards_sql
from sluice.sources.tables import read_table

FEEDS = ["hazard_events", "places", "hourly_weather"]


@pytest.mark.parametrize("job, sql", [(hazards.hazard_context, hazards_sql.HAZARD_CONTEXT_SQL),
                                      (hazards.hazard_report, hazards_sql.HAZARD_REPORT_SQL)], ids=["context", "report"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck_connection(tables, FEEDS), sql, digits=9)


def km(a, b) -> float:
    lat, lon, other_lat, other_lon = map(math.radians, (a.latitude, a.longitude, b.latitude, b.longitude))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_episodes_equal_comparing_all_events(spark, odd):
    rng, start = random.Random(5), dt.datetime(2025, 1, 1)
    spots = [(89.8, 0.0), (0.0, 179.9), (-45.0, 10.0)]

    def event(k):
        lat, lon = rng.choice(spots)
        lat, lon = min(90.0, lat + rng.uniform(-1, 1)), lon + rng.uniform(-1, 1) * (180 if lat > 89 else 1)
        return (f"e{k}", rng.choice(["flood", None]), None, start + dt.timedelta(hours=rng.uniform(0, 300)), lat,
                (lon + 180) % 360 - 180, start)

    raw = read_table(spark, odd, "hazard_events")
    rows = [*map(event, range(300)), ("off", "flood", None, start, 91.0, 0.0, start), ("none", "flood", None, start, None, 0.0, start)]
    for reports in (spark.createDataFrame(rows, raw.schema), raw):
        events = {r.event_id: r for r in reports.orderBy("reported_at").collect()}
        on_earth = [r for r in events.values() if r.latitude is not None and r.longitude is not None
                    and abs(r.latitude) <= 90 and abs(r.longitude) <= 180]
        root = smallest_reachable((a.event_id, b.event_id) for a, b in itertools.combinations(on_earth, 2)
                                  if (a.event_type or "UNKNOWN") == (b.event_type or "UNKNOWN")
                                  and abs(a.occurred_at - b.occurred_at) <= dt.timedelta(hours=24) and km(a, b) <= 50)
        groups: dict[str, list] = {}
        for name, one in events.items():
            groups.setdefault(root.get(name, name), []).append(one.occurred_at)
        want = {(name, one.event_type or "UNKNOWN", root.get(name, name), len(times), min(times), max(times))
                for name, one in events.items() for times in [groups[root.get(name, name)]]}
        got = hazards.hazard_groups(reports).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_poles_meridian_and_missing_lists(spark):
    at = dt.datetime(2025, 1, 1, 23, 40)
    event = lambda name, lat, lon: (name, None, None, at, lat, lon, at)
    events = spark.createDataFrame(
        [event("pole", 89.9, 0.0), event("line", 0.0, 179.9), event("far", 10.0, 10.0), event("none", None, 1.0),
         event("off", 91.0, 0.0)],
        "event_id string, event_type string, title string, occurred_at timestamp, latitude double, longitude double, "
        "reported_at timestamp")
    places = spark.createDataFrame([("b", "Pole", 89.9, 180.0), ("a", None, 0.0, -179.9), ("c", "Off", 91.0, 0.0)],
                                   "place_id string, display_name string, latitude double, longitude double")
    hours = ["2025-01-01T00:00", "2025-01-02T00:00", None]
    weather = spark.createDataFrame(
        [("s1", 89.9, 180.0, hours, [1.0, 2.0], None), ("s2", 0.0, -179.9, hours[:1], None, [3]),
         ("s0", 0.0, -179.7, hours[1:], [9.0], [9])],
        "site_id string, latitude double, longitude double, time array<string>, temperature_2m array<double>, "
        "weather_code array<bigint>")
    for name in set(hazards.WEATHER) - {"temperature_2m", "weather_code"}:
        weather = weather.withColumn(name, weather["temperature_2m"])
    got = {r.event_id: (r.address, r.weather_time and r.weather_time.day, r.temperature_2m, r.weather_code)
           for r in hazards.hazard_table(events, places, weather).collect()}
    missing = ("Address not found", None, None, None)
    assert got == {"pole": ("Pole", 2, 2.0, None), "line": ("Address not found", 1, None, 3),
                   "far": missing, "none": missing, "off": missing}
