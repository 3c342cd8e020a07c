"""Forecasts of video views from the snapshots up to a date."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.sports import video_metrics_daily

DEFAULT_FORECAST_AS_OF = dt.date(2025, 3, 1)
#: A video's age is split at each doubling; views grow at one rate in between.
DOUBLINGS = 12


def _doublings(day: str, first: str) -> Column:
    """How often a video's age in days (1 on its first day) has doubled."""
    return F.log2(F.date_diff(day, first) + 1.0)


def growth_rates(history: DataFrame) -> list[float]:
    """How much ln(views) grows from one doubling of a video's age to the next,
    over all videos: one number for each of ``DOUBLINGS``.

    Rates come from neighbouring snapshots of a video.  Views don't shrink, so
    no rate is below 0; ages without snapshots have the rate before them.
    """
    in_order = Window.partitionBy("video_id").orderBy("snapshot_date")
    steps = history.select("age", (F.lead("age").over(in_order) - F.col("age")).alias("time"),
                           (F.lead("size").over(in_order) - F.col("size")).alias("growth"))
    band = F.least(F.floor("age"), F.lit(DOUBLINGS - 1)).alias("band")
    found = {r.band: r.rate for r in steps.where("time > 0").groupBy(band)
             .agg((F.sum("growth") / F.sum("time")).alias("rate")).collect()}  # one row per doubling
    rates: list[float] = []
    for k in range(DOUBLINGS):
        rates.append(max(0.0, found.get(k, rates[-1] if rates else 0.0)))
    return rates


def forecast_views(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Each snapshot from ``as_of`` on beside the views forecast for its day.

    All videos share one growth curve over their age.  A video's own level is
    the mean distance of its earlier snapshots from that curve, so a single
    odd count moves it little.  Only snapshots before ``as_of`` are learnt from.
    """
    counted = daily.where("view_count >= 0").select("video_id", "snapshot_date", "view_count")
    past = counted.where(F.col("snapshot_date") < F.lit(as_of))
    first = past.groupBy("video_id").agg(F.min("snapshot_date").alias("first"))
    history = past.join(first, "video_id").select(
        "*", _doublings("snapshot_date", "first").alias("age"), F.log(F.col("view_count") + 1.0).alias("size"))
    rates = growth_rates(history)

    def curve(age: Column) -> Column:
        parts = [F.greatest(age - k, F.lit(0.0)) for k in range(DOUBLINGS)]
        return reduce(lambda a, b: a + b, (rate * (F.least(part, F.lit(1.0)) if k < DOUBLINGS - 1 else part)
                                           for k, (rate, part) in enumerate(zip(rates, parts))))

    levels = history.groupBy("video_id", "first").agg(
        F.avg(F.col("size") - curve(F.col("age"))).alias("level"), F.max_by("view_count", "snapshot_date").alias("last_views"))
    expected = F.exp(F.col("level") + curve(_doublings("snapshot_date", "first"))) - 1
    return counted.where(F.col("snapshot_date") >= F.lit(as_of)).join(levels, "video_id").select(
        "video_id", "snapshot_date", "last_views", F.greatest(expected, F.lit(0.0)).alias("predicted_views"),
        F.col("view_count").alias("actual_views"))


def view_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_FORECAST_AS_OF) -> DataFrame:
    """Forecast of each video's views on later days, learnt from the snapshots before ``as_of``."""
    return forecast_views(video_metrics_daily(spark, base_dir), as_of)
