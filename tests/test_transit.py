"""Transit jobs against their reference SQL and against hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from compare import assert_same, duck_connection
from sluice.plans import transit, transit_sql
from sluice.sources.tables import feed_schema

FEEDS = ["stop_predictions", "platform_minutes", "train_positions"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connection(sf001, FEEDS)


@pytest.mark.parametrize("job, sql", [
    (transit.integrate_transit_feeds, transit_sql.INTEGRATED_TRANSIT_SQL),
    (transit.transit_analysis_view, transit_sql.TRANSIT_VIEW_SQL),
    (transit.transit_wait_times, transit_sql.TRANSIT_WAIT_TIMES_SQL),
    (transit.transit_on_time, transit_sql.TRANSIT_ON_TIME_SQL),
    (transit.vehicle_latest_positions, transit_sql.VEHICLE_LATEST_POSITIONS_SQL),
    (transit.busy_stations, transit_sql.BUSY_STATIONS_SQL),
    (transit.prediction_reliability, transit_sql.PREDICTION_RELIABILITY_SQL),
    (transit.recent_transit, transit_sql.RECENT_TRANSIT_SQL),
    (transit.transit_daily_volume, transit_sql.TRANSIT_DAILY_VOLUME_SQL),
    (transit.quiet_transit_days, transit_sql.QUIET_TRANSIT_DAYS_SQL),
    (transit.station_wait_deviation, transit_sql.STATION_WAIT_DEVIATION_SQL),
    (transit.nearest_position_for_prediction, transit_sql.NEAREST_POSITION_FOR_PREDICTION_SQL),
    (transit.station_headway, transit_sql.STATION_HEADWAY_SQL),
    (transit.vehicle_dwell, transit_sql.VEHICLE_DWELL_SQL),
    (transit.prediction_accuracy, transit_sql.PREDICTION_ACCURACY_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_quartiles_within_rank_tolerance(spark, sf001, con):
    got = {(r.transit_system, r.time_period): (r.q1, r.q3)
           for r in transit.wait_time_quartiles(spark, sf001).collect()}
    groups = con.sql(transit_sql.WAIT_TIME_QUARTILES_BOUNDS_SQL).fetchall()
    assert len(got) == len(groups)
    for system, period, n, values in groups:
        q1, q3 = got[(system, period)]
        for q, frac in ((q1, 0.25), (q3, 0.75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (system, period, q)
            tol = max(1, 0.01 * n)
            assert any(abs(r - frac * n) <= tol + 1 for r in ranks), (system, period, q, frac)


def test_accuracy_of_odd_rows(spark, odd):
    assert_same(transit.prediction_accuracy(spark, odd), duck_connection(odd, FEEDS), transit_sql.PREDICTION_ACCURACY_SQL)


def test_stored_sketches_answer_for_weeks(spark, sf001, scratch_dir):
    view = transit.transit_analysis_view(spark, sf001)
    path = f"{scratch_dir}/waits"
    transit.wait_sketches(view).write.parquet(path)
    assert spark.read.parquet(path).count() == transit.wait_sketches(view).count()
    waits: dict[tuple, list[int]] = {}
    for r in transit._upcoming(view).select("transit_system", "time_period", "recorded_date", "predicted_wait_minutes").collect():
        monday = r.recorded_date - dt.timedelta(days=r.recorded_date.weekday())
        waits.setdefault((r.transit_system, r.time_period, monday), []).append(r.predicted_wait_minutes)
    rows = transit.weekly_wait_quartiles(spark, sf001).collect()
    assert {(r.transit_system, r.time_period, r.week): r.arrivals for r in rows} == {k: len(v) for k, v in waits.items()}
    for r in rows:
        values = waits[r.transit_system, r.time_period, r.week]
        for value, part in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            slack = 1 + 0.005 * len(values)
            assert value in values and below - slack <= part * len(values) <= up_to + slack


def _ts(h, m=0, s=0, day=3):
    return dt.datetime(2025, 3, day, h, m, s, tzinfo=dt.timezone.utc)


def test_board_minutes_and_flags(spark):
    board = spark.createDataFrame([
        Row(source="wmata", prediction_id="a", station_code="A01", station_name="X", train_line="RD",
            destination_name="D", car_count="6", minutes_to_arrival="ARR", recorded_at=_ts(8)),
        Row(source="wmata", prediction_id="b", station_code="A01", station_name="X", train_line="RD",
            destination_name="D", car_count="-", minutes_to_arrival="7", recorded_at=_ts(8)),
        Row(source="wmata", prediction_id="c", station_code="A01", station_name=None, train_line=None,
            destination_name="D", car_count="", minutes_to_arrival="---", recorded_at=_ts(8)),
        Row(source="WMATA", prediction_id="d", station_code="A01", station_name="X", train_line="RD",
            destination_name="D", car_count="6", minutes_to_arrival="3", recorded_at=_ts(8)),
    ], "source string, prediction_id string, station_code string, station_name string, "
       "train_line string, destination_name string, car_count string, minutes_to_arrival string, "
       "recorded_at timestamp")
    empty_stops = spark.createDataFrame([], feed_schema("stop_predictions"))
    positions = spark.createDataFrame([
        Row(source="cta", vehicle_id="9", route_id="red", next_station_id="40000",
            next_station_name="S", direction=1, predicted_arrival_time=_ts(9), is_approaching="1",
            is_delayed="1", latitude="41.5", longitude="", heading=None, recorded_at=_ts(8, 59)),
    ], feed_schema("train_positions"))
    out = transit.conform_transit(empty_stops, board, positions).collect()
    by_id = {r.prediction_id: r for r in out if r.prediction_id}
    assert by_id["a"].arrival_time == _ts(8).replace(tzinfo=None)
    assert by_id["b"].arrival_time == _ts(8, 7).replace(tzinfo=None)
    assert by_id["c"].arrival_time is None
    assert "d" not in by_id
    pos = [r for r in out if r.data_type == "position"][0]
    assert pos.status == "Approaching;Delayed;" and pos.latitude == 41.5 and pos.longitude is None


def test_whole_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(_ts(8), _ts(8, 1, 59)), (_ts(8), _ts(7, 58, 30))], "recorded_at timestamp, arrival_time timestamp")
    out = transit.analysis_view(df.selectExpr(
        "recorded_at", "arrival_time", "'x' as transit_system")).collect()
    assert sorted(r.predicted_wait_minutes for r in out) == [-1, 1]


def test_written_table_round_trips_and_reruns_replace(spark, odd, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "integrated")
    integrated = transit.integrate_transit_feeds(spark, odd)
    transit.write_integrated_transit(integrated, path)
    transit.write_integrated_transit(integrated, path)
    back = spark.read.parquet(path).select(*transit.INTEGRATED_COLUMNS)
    from compare import spark_rows
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(integrated), key=repr)
    days = {r.recorded_date for r in spark.read.parquet(path).select("recorded_date").distinct().collect()}
    assert len(days) > 1
