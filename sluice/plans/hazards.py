"""Natural hazards with the nearest address and the weather around them, and the disasters they belong to."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.graphs import joined_groups
from sluice.operators.joins import nearest_place, nearest_reading, sphere_cell, within_radius
from sluice.operators.windows import latest
from sluice.session import use_utc
from sluice.sources.tables import read_table

WEATHER = ("temperature_2m", "apparent_temperature", "precipitation", "wind_speed_10m", "wind_gusts_10m",
           "cloud_cover", "weather_code")
#: Radius of the sphere on which distances of hazards are given, in kilometres.
EARTH_KM = 6371.0


def hazard_table(reports: DataFrame, places: DataFrame, weather: DataFrame, radius_km: float = 50) -> DataFrame:
    """One row per event from its latest report, with the address of the nearest
    place and the hour of weather nearest in space, then in time.

    Both lie within ``radius_km``.  An event without a place near it has the
    address ``Address not found``; one without weather keeps NULL there.
    """
    events = latest(reports, ["event_id"], "reported_at").select(
        "event_id", F.coalesce("event_type", F.lit("UNKNOWN")).alias("event_type"), "title", "occurred_at",
        "latitude", "longitude")
    addresses = places.select("place_id", "display_name", F.col("latitude").alias("place_latitude"),
                              F.col("longitude").alias("place_longitude"))
    placed = nearest_place(events, addresses, radius_km, place_cols=("place_id", "display_name"), earth_km=EARTH_KM)
    placed = placed.select(*events.columns, F.coalesce("display_name", F.lit("Address not found")).alias("address"))
    return (nearest_reading(placed, "event_id", "occurred_at", weather, WEATHER, radius_km, earth_km=EARTH_KM)
            .withColumnRenamed("reading_time", "weather_time"))


def hazard_context(spark: SparkSession, base_dir: str, radius_km: float = 50) -> DataFrame:
    """Hazard events with the nearest address and the weather at the nearest site and hour."""
    use_utc(spark)
    return hazard_table(*(read_table(spark, base_dir, name) for name in ("hazard_events", "places", "hourly_weather")),
                        radius_km)


def hazard_summary(context: DataFrame) -> DataFrame:
    """Events and their weather over all, and by address, type and month (UTC).

    Measures leave out events without them.  ``strongest_event_id`` is the
    event with the strongest gust, the smaller id of equal ones.
    """
    named = {"all": F.lit("all"), "address": F.col("address"), "event_type": F.col("event_type"),
             "month": F.date_format("occurred_at", "yyyy-MM")}
    entries = F.array(*(F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in named.items()))
    strongest = F.min(F.when(F.col("wind_gusts_10m").isNotNull(), F.struct(-F.col("wind_gusts_10m"), "event_id")))
    return (context.select("*", F.inline(entries)).groupBy("dimension", "value")
            .agg(F.count("*").alias("events"), F.avg("temperature_2m").alias("avg_temperature"),
                 F.avg("wind_speed_10m").alias("avg_wind_speed"), F.max("wind_speed_10m").alias("max_wind_speed"),
                 F.avg("cloud_cover").alias("avg_cloud_cover"), F.max("wind_gusts_10m").alias("max_wind_gust"),
                 strongest["event_id"].alias("strongest_event_id")))


def hazard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hazard events and the weather around them by address, type and month, and over all."""
    return hazard_summary(hazard_context(spark, base_dir))


def hazard_groups(reports: DataFrame, radius_km: float = 50, hours: float = 24) -> DataFrame:
    """Each event with the disaster it belongs to: events of one type that lie
    at most ``radius_km`` and ``hours`` apart, directly or through others.

    Events without a place on earth stand alone.

    The earth is cut into cubes and time into stretches so small that all
    events of a type in one cell belong together.  Only places in different
    cells near each other are compared, each with its first and last event in
    the stretch: two stretches of events with gaps of at most ``hours`` are
    linked when the later starts at most that long after the earlier ends.
    """
    reach = int(hours * 3_600_000_000)
    width = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) / math.sqrt(3) * (1 - 1e-9)

    def cell(stretch: str, lat: str, lon: str) -> Column:
        """The cell as text: whole numbers, then the type."""
        return F.concat_ws(" ", stretch, *sphere_cell(F.col(lat), F.col(lon), width), "event_type")

    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    events = (latest(reports.select("event_id", "event_type", "occurred_at", "latitude", "longitude", "reported_at"),
                     ["event_id"], "reported_at")
              .withColumn("event_type", F.coalesce("event_type", F.lit("UNKNOWN")))
              .withColumn("stretch", F.floor(F.unix_micros("occurred_at") / (reach + 1))))
    sites = events.where(on_earth).groupBy("event_type", "stretch", "latitude", "longitude").agg(
        F.min(F.unix_micros("occurred_at")).alias("first"), F.max(F.unix_micros("occurred_at")).alias("last"))
    # Sites are repeated for the comparison, so they carry no more than it needs.
    others = sites.select("event_type", F.explode(F.array(F.col("stretch"), F.col("stretch") + 1)).alias("stretch"),
                          F.col("stretch").alias("other_stretch"),
                          *(F.col(name).alias(f"other_{name}") for name in ("latitude", "longitude", "first", "last")))
    near = within_radius(sites, others, radius_km, "latitude", "longitude", "other_latitude", "other_longitude", EARTH_KM,
                         by=("event_type", "stretch"))
    near = (near.withColumn("cell", cell("stretch", "latitude", "longitude"))
            .withColumn("other_cell", cell("other_stretch", "other_latitude", "other_longitude")))
    # Within a stretch each link is found from both its ends; one of them is enough.
    links = near.where((F.col("first") - F.col("other_last") <= reach) & (F.col("other_first") - F.col("last") <= reach)
                       & ((F.col("cell") < F.col("other_cell")) | (F.col("stretch") != F.col("other_stretch"))))
    cells = joined_groups(links.select(F.explode(F.array("cell", "other_cell")).alias("cell"), F.col("cell").alias("linked")),
                          "cell", "linked")
    placed = events.withColumn("cell", F.when(on_earth, cell("stretch", "latitude", "longitude")))
    grouped = placed.join(cells, "cell", "left").select(
        "event_id", "event_type", "occurred_at",
        F.coalesce("root", "cell", F.concat(F.lit("event "), "event_id")).alias("disaster"))
    episodes = grouped.groupBy("disaster").agg(
        F.min("event_id").alias("episode_id"), F.count("*").alias("episode_events"),
        F.min("occurred_at").alias("started_at"), F.max("occurred_at").alias("ended_at"))
    return grouped.join(episodes, "disaster").select("event_id", "event_type", *episodes.columns[1:])


def hazard_episodes(spark: SparkSession, base_dir: str, radius_km: float = 50, hours: float = 24) -> DataFrame:
    """Hazard events grouped into disasters by type, nearness and time."""
    use_utc(spark)
    return hazard_groups(read_table(spark, base_dir, "hazard_events"), radius_km, hours)
