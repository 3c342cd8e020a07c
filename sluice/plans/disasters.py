"""Disasters: events located and dated, enriched with the nearest-hour
weather of their grid cell and the nearest known place as their address.

Per-event API lookups become joins: hourly weather rows share a grid cell
with the event (an equi-join on the cell and the day), and addresses come
from a places table through the grid-cell nearest-place join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import nearest_place, nearest_time_join

WEATHER_COLUMNS = ("temperature_2m", "apparent_temperature", "precipitation", "wind_speed_10m",
                   "wind_gusts_10m", "cloud_cover", "weather_code")


def _cell(lat: str, lon: str, size: float) -> list:
    return [F.floor(F.col(lat) / size).cast("bigint").alias("cell_y"),
            F.floor(F.col(lon) / size).cast("bigint").alias("cell_x")]


def disaster_events(events: DataFrame, hourly: DataFrame, places: DataFrame, cell: float = 0.25,
                    radius_km: float = 25.0) -> DataFrame:
    """Events (lat, lon, timestamp[, type, title]) with the weather hour nearest in
    time within their cell (the event's day or the next; the earlier hour wins a
    tie) and the nearest place within ``radius_km`` as the address.

    ``hourly`` has latitude, longitude, time and the weather columns; ``places``
    has place_latitude, place_longitude and address.
    """
    ev = events.select(
        F.sha2(F.concat_ws("|", F.col("lat").cast("string"), F.col("lon").cast("string"),
                           F.col("timestamp").cast("string")), 256).alias("event_id"),
        F.coalesce(F.col("type"), F.lit("UNKNOWN")).alias("type") if "type" in events.columns
        else F.lit("UNKNOWN").alias("type"),
        F.col("title") if "title" in events.columns else F.lit(None).cast("string").alias("title"),
        "timestamp", "lat", "lon", *_cell("lat", "lon", cell))
    wx = hourly.select(*_cell("latitude", "longitude", cell), F.col("time").alias("weather_time"),
                       *WEATHER_COLUMNS)
    with_weather = nearest_time_join(ev, wx, ["cell_y", "cell_x"], "timestamp", "weather_time",
                                     list(WEATHER_COLUMNS))
    located = nearest_place(with_weather.withColumnRenamed("lat", "latitude").withColumnRenamed("lon", "longitude"),
                            places, radius_km=radius_km)
    return located.select("event_id", "type", "title", "timestamp", F.col("latitude").alias("lat"),
                          F.col("longitude").alias("lon"), "address", *WEATHER_COLUMNS)


def disasters_by_address(df: DataFrame, top: int = 10) -> DataFrame:
    return (df.groupBy("address").agg(F.count(F.lit(1)).alias("disaster_count"))
            .orderBy(F.col("disaster_count").desc(), F.col("address").asc_nulls_last()).limit(top))


def disaster_weather(df: DataFrame) -> DataFrame:
    return df.agg(F.avg("temperature_2m").alias("avg_temp"), F.avg("wind_speed_10m").alias("avg_wind"),
                  F.avg("cloud_cover").alias("avg_cloudiness"), F.count(F.lit(1)).alias("event_count"))


def wind_by_type(df: DataFrame) -> DataFrame:
    return (df.groupBy("type").agg(F.count(F.lit(1)).alias("events"), F.avg("wind_speed_10m").alias("avg_wind"),
                                   F.max("wind_speed_10m").alias("max_wind"))
            .orderBy(F.col("avg_wind").desc_nulls_last(), "type"))


def disasters_by_month(df: DataFrame) -> DataFrame:
    return (df.groupBy(F.date_format("timestamp", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_disasters")).orderBy("month"))


def strongest_gusts(df: DataFrame, top: int = 5) -> DataFrame:
    return df.orderBy(F.col("wind_gusts_10m").desc_nulls_last(), "event_id").limit(top)
