"""Environment: hourly weather and air quality from parallel arrays, and
streamflow readings, joined on the hour.

Changes between readings are taken per measuring site (a window per site,
ordered by time), never over one global ordering, so the work spreads over
sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.reshape import zip_series

WEATHER_PAYLOAD = ("latitude double, longitude double, hourly struct<time:array<string>, "
                   "temperature_2m:array<double>, precipitation:array<double>, "
                   "wind_speed_10m:array<double>>")
AIR_PAYLOAD = ("hourly struct<time:array<string>, pm10:array<double>, pm2_5:array<double>, "
               "carbon_monoxide:array<double>, nitrogen_dioxide:array<double>, ozone:array<double>, "
               "sulphur_dioxide:array<double>>")
WATER_PAYLOAD = ("value struct<timeSeries:array<struct<sourceInfo:struct<siteName:string, "
                 "siteCode:array<struct<value:string>>, geoLocation:struct<geogLocation:struct<"
                 "latitude:double, longitude:double>>>, values:array<struct<value:array<struct<"
                 "value:string, dateTime:string>>>>>>>")


def _hour(text: str, zone: str | None = None) -> Column:
    """Hourly time text as a UTC instant; ``zone`` names the zone of text without an offset."""
    ts = F.coalesce(F.try_to_timestamp(F.col(text), F.lit("yyyy-MM-dd'T'HH:mm")),
                    F.try_to_timestamp(F.col(text)))
    return F.to_utc_timestamp(ts, zone) if zone else ts


def weather_series(raw: DataFrame, zone: str | None = None) -> DataFrame:
    """One row per hour from a forecast payload's parallel arrays (``payload`` column)."""
    rows = zip_series(raw.select("payload.*"), ["hourly.time", "hourly.temperature_2m",
                                                "hourly.precipitation", "hourly.wind_speed_10m"],
                      ["time", "temperature_2m", "precipitation_mm", "wind_speed_10m"],
                      carry=["latitude", "longitude"])
    return rows.select(_hour("time", zone).alias("timestamp"), "temperature_2m", "precipitation_mm",
                       "wind_speed_10m", "latitude", "longitude")


def air_series(raw: DataFrame, zone: str | None = None) -> DataFrame:
    """One row per hour of pollutant readings."""
    names = ["time", "pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide"]
    rows = zip_series(raw.select("payload.*"), [f"hourly.{n}" for n in names], names)
    return rows.select(_hour("time", zone).alias("timestamp"), *names[1:])


def streamflow(raw: DataFrame) -> DataFrame:
    """Readings of each payload's first series, with the site's fields; readings
    carry their own offset and are stored as UTC instants."""
    first = F.get(F.col("payload.value.timeSeries"), 0)
    series = raw.select(first.alias("ts"))
    return (series.select(F.get(F.col("ts.sourceInfo.siteCode"), 0)["value"].alias("site_id"),
                          F.col("ts.sourceInfo.siteName").alias("site_name"),
                          F.col("ts.sourceInfo.geoLocation.geogLocation.latitude").alias("latitude"),
                          F.col("ts.sourceInfo.geoLocation.geogLocation.longitude").alias("longitude"),
                          F.inline(F.get(F.col("ts.values"), 0)["value"]))
            .select(F.try_to_timestamp(F.col("dateTime")).alias("timestamp"), "site_id", "site_name",
                    F.col("value").try_cast("double").alias("streamflow_cfs"), "latitude", "longitude"))


def rain_and_flow(weather: DataFrame, water: DataFrame) -> DataFrame:
    """Hourly precipitation beside streamflow and the site's previous flow
    (taken after the join and the NULL filters)."""
    j = (weather.join(water, "timestamp")
         .where(F.col("precipitation_mm").isNotNull() & F.col("streamflow_cfs").isNotNull()))
    prev = F.lag("streamflow_cfs").over(Window.partitionBy("site_id").orderBy("timestamp"))
    return j.select("timestamp", "site_id", "precipitation_mm", "streamflow_cfs",
                    prev.alias("previous_streamflow"))


def worst_air_hours(air: DataFrame, top: int = 5) -> DataFrame:
    """Hours of the day with the highest mean PM2.5."""
    return (air.where(F.col("pm2_5").isNotNull())
            .groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.avg("pm2_5").alias("avg_pm2_5"), F.avg("ozone").alias("avg_ozone"))
            .orderBy(F.col("avg_pm2_5").desc(), "hour").limit(top))


def worst_air_days(air: DataFrame, weather: DataFrame, top: int = 5) -> DataFrame:
    """Days with the highest mean PM2.5, with that day's mean temperature and wind."""
    return (air.join(weather, "timestamp")
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.avg("pm2_5").alias("avg_pm2_5"), F.avg("temperature_2m").alias("avg_temp"),
                 F.avg("wind_speed_10m").alias("avg_wind"))
            .orderBy(F.col("avg_pm2_5").desc_nulls_last(), "date").limit(top))


def flow_jumps(water: DataFrame, top: int = 10) -> DataFrame:
    """Largest percent increases between consecutive readings of a site."""
    prev = F.lag("streamflow_cfs").over(Window.partitionBy("site_id").orderBy("timestamp"))
    pct = F.try_divide((F.col("streamflow_cfs") - F.col("previous_flow")) * 100.0, F.col("previous_flow"))
    return (water.withColumn("previous_flow", prev).where(F.col("previous_flow").isNotNull())
            .select("timestamp", "site_id", pct.alias("percent_change"))
            .where(F.col("percent_change").isNotNull())
            .orderBy(F.col("percent_change").desc(), "timestamp", "site_id").limit(top))


def wet_polluted_hours(weather: DataFrame, air: DataFrame, water: DataFrame,
                       rain_mm: float = 2.0, pm25: float = 25.0) -> DataFrame:
    """Hours with more than ``rain_mm`` of rain and PM2.5 above ``pm25``, with all three series."""
    return (weather.where(F.col("precipitation_mm") > rain_mm)
            .join(air.where(F.col("pm2_5") > pm25), "timestamp")
            .join(water, "timestamp")
            .select("timestamp", "temperature_2m", "precipitation_mm", "pm2_5", "ozone", "site_id",
                    "streamflow_cfs")
            .orderBy("timestamp", "site_id"))
