"""Ridership: counts summed per calendar day and the quietest days.

Records may arrive in shards that split a day across files; the daily total is
one global grouped sum (partially aggregated per task), so a day appears once
however it was sharded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.reshape import row_total
from sluice.plans.transit import at_or_below_percentile


def daily_totals(records: DataFrame, ts: str = "ts", value: str = "riders") -> DataFrame:
    """Per calendar day: the sum of ``value`` (NULLs ignored) and the record count."""
    return records.groupBy(F.to_date(ts).alias("day")).agg(
        F.sum(F.col(value).cast("double")).alias(value), F.count(F.lit(1)).alias("records"))


def low_days(daily: DataFrame, value: str = "riders", p: float = 0.1) -> DataFrame:
    """Days at or below the exact (interpolated) ``p`` percentile of the daily values,
    computed over all days before anything is joined to them."""
    return at_or_below_percentile(daily, value, p).select("day", value, f"p{int(round(p * 100))}")


def _day_type(day: str) -> Column:
    return F.when(F.dayofweek(day).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def low_ridership_weather(metro: DataFrame, weather: DataFrame, p: float = 0.1) -> DataFrame:
    """Days at or below the ``p`` percentile of ridership (taken over all days
    before the join), with that day's weather, fewest riders first."""
    low = at_or_below_percentile(metro.select("date", "ridership"), "ridership", p)
    return (low.join(weather, "date")
            .select("date", "ridership", "mean_temp", "precipitation_sum", "weather_code")
            .orderBy("ridership", "date"))


def ridership_by_weather(metro: DataFrame, weather: DataFrame) -> DataFrame:
    """Per weather code: mean temperature, precipitation and ridership, and day count."""
    return (metro.join(weather, "date").groupBy("weather_code")
            .agg(F.round(F.avg("mean_temp"), 1).alias("avg_temp"),
                 F.round(F.avg("precipitation_sum"), 2).alias("avg_precip"),
                 F.round(F.avg("ridership"), 0).alias("avg_ridership"),
                 F.count(F.lit(1)).alias("day_count"))
            .orderBy(F.col("avg_ridership").desc(), "weather_code"))


def ridership_by_day_type(metro: DataFrame) -> DataFrame:
    """Total ridership per month of year (``01``..``12``) and day type."""
    return (metro.groupBy(F.date_format("date", "MM").alias("month"), _day_type("date").alias("day_type"))
            .agg(F.sum("ridership").alias("total_ridership")).orderBy("month", "day_type"))


def sunny_vs_other(metro: DataFrame, weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Mean ridership and traffic on clear days (weather code 0) and the rest."""
    kind = F.when(F.col("weather_code") == 0, F.lit("Sunny")).otherwise(F.lit("Non-Sunny"))
    return (weather.join(metro, "date").join(traffic, "date")
            .groupBy(kind.alias("weather_type"))
            .agg(F.round(F.avg("ridership"), 0).alias("avg_ridership"),
                 F.round(F.avg("vol"), 0).alias("avg_traffic_volume"),
                 F.count(F.lit(1)).alias("day_count"))
            .orderBy("weather_type"))


def busiest_traffic_days(traffic: DataFrame, weather: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` days by traffic volume, with that day's weather."""
    return (traffic.join(weather, "date")
            .select("date", F.col("vol").alias("traffic_volume"), "mean_temp", "max_temp", "min_temp",
                    "precipitation_sum", "weather_code")
            .orderBy(F.col("traffic_volume").desc(), "date").limit(top))


def daily_traffic(raw: DataFrame, hour_columns: list[str], day_col: str = "date",
                  area_col: str | None = None, area: str | None = None,
                  since: str | None = None) -> DataFrame:
    """Daily traffic volume: hourly count columns (text) added per row, rows of
    one area from ``since`` on, summed per day (one global aggregate, so a day
    split across shards appears once)."""
    rows = raw
    if area_col and area is not None:
        rows = rows.where(F.col(area_col) == area)
    day = F.to_date(F.col(day_col))
    if since:
        rows = rows.where(day >= F.lit(since))
    return rows.groupBy(day.alias("date")).agg(F.sum(row_total(hour_columns)).alias("vol"))
