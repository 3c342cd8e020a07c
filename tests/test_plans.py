"""Physical plans: rewritten joins stay equi-joins, filters reach the scans,
and built-in jobs run no Python."""

from __future__ import annotations

import pytest

from sluice.operators import joins
from sluice.plans import sports, sports_reports, transit


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sports_reports.impact_decay, sports.integrated_events_analysis], ids=lambda f: f.__name__)
def test_only_names_are_broadcast(spark, sf001, job):
    joined = [line for line in _plan(job(spark, sf001)).splitlines() if "BroadcastHashJoin" in line]
    assert joined and all("[name#" in line for line in joined)


def test_proximity_join_is_an_equi_join(spark):
    pts = spark.createDataFrame([(1, 41.0, -87.0)], "pid int, latitude double, longitude double")
    obs = spark.createDataFrame([(2, 41.05, -87.05)], "oid int, obs_latitude double, obs_longitude double")
    plan = _plan(joins.proximity_join(pts, obs))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_substring_join_is_an_equi_join(spark):
    texts = spark.createDataFrame([(1, "abc united")], "id int, t string")
    pats = spark.createDataFrame([("united",), ("ab",)], "p string")
    plan = _plan(joins.contains_join(texts, "t", pats, "p"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001, capsys):
    df = transit.busy_stations(spark, sf001)
    assert _plan(df).count("FileScan") == 3  # one scan per feed
    df.explain("formatted")
    text = capsys.readouterr().out
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 3 and all("GreaterThan(recorded_at" in line for line in pushed)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    # Only the columns the report uses are read: no coordinates, no headings.
    assert schemas and not any("latitude" in line or "heading" in line for line in schemas)


def test_latest_row_is_a_partial_aggregate(spark, sf001):
    plan = _plan(sports.normalise_sport_events(spark, sf001))
    assert "partial_max_by" in plan and "Window" not in plan
