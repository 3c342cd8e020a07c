"""View forecasts are nearer than the last count and learn from the past alone."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import forecasts
from sluice.plans.sports import video_metrics_daily

AS_OF = forecasts.DEFAULT_FORECAST_AS_OF


def test_nearer_than_the_last_count(spark, data_root):
    rows = forecasts.view_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
    miss = lambda guess: sum(abs(math.log(guess(r) + 1) - math.log(r.actual_views + 1)) for r in rows) / len(rows)
    ratio = miss(lambda r: r.predicted_views) / miss(lambda r: r.last_views)
    assert len(rows) >= 100 and ratio <= 0.8, ratio


def test_later_counts_change_nothing(spark, odd):
    daily = video_metrics_daily(spark, odd)
    later = F.when(F.col("snapshot_date") >= F.lit(AS_OF), F.col("view_count") * 7 + 1).otherwise(F.col("view_count"))
    forecast = lambda df: {(r.video_id, r.snapshot_date): r.predicted_views for r in forecasts.forecast_views(df, AS_OF).collect()}
    want, got = forecast(daily), forecast(daily.withColumn("view_count", later))
    assert want and want.keys() == got.keys()
    assert all(value >= 0 and got[key] == pytest.approx(value) for key, value in want.items())


def test_steady_growth_goes_on(spark):
    rows = [(f"v{k}", AS_OF.replace(month=1, day=d), (k + 1) * 1000 * d) for k in range(3) for d in range(1, 32)]
    rows += [("v0", AS_OF.replace(day=4), 1), ("new", AS_OF, 5), ("v1", AS_OF.replace(day=5), None)]
    got, = forecasts.forecast_views(spark.createDataFrame(rows, "video_id string, snapshot_date date, view_count long"), AS_OF).collect()
    assert (got.video_id, got.last_views, got.actual_views) == ("v0", 31_000, 1)
    assert got.predicted_views == pytest.approx(63_000, rel=0.05)  # day 63
