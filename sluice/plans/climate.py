"""Climate: city weather and air quality with bands, country GDP with growth,
one combined view and the questions on it.

The combined view gives each weather reading its city's country, the city's
most recent air-quality reading and the country's latest non-NULL GDP.  Air
readings are reduced to one per city before the join, so a city with many
readings on both sides never produces every weather-by-air pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.cleaning import band
from sluice.operators.windows import growth_pct, latest

TEMPERATURE_BANDS = ([10, 25], ["Cold", "Moderate", "Hot"])
AQI_BANDS = ([50, 100, 150, 200, 300], ["Good", "Moderate", "Unhealthy for Sensitive Groups",
                                        "Unhealthy", "Very Unhealthy", "Hazardous"])


def weather_table(weather: DataFrame) -> DataFrame:
    """Adds the temperature band (below 10 Cold, below 25 Moderate, else Hot) and
    the high-humidity flag (1 above 80, else 0)."""
    return (weather.withColumn("temperature_category", band(F.col("temperature"), *TEMPERATURE_BANDS))
            .withColumn("high_humidity_flag",
                        F.when(F.col("humidity") > 80, F.lit(1)).otherwise(F.lit(0)).cast("bigint")))


def air_quality_table(air: DataFrame) -> DataFrame:
    """Adds the AQI band (upper bounds inclusive)."""
    return air.withColumn("aqi_category", band(F.col("aqi"), *AQI_BANDS, upper_inclusive=True))


def gdp_table(gdp: DataFrame) -> DataFrame:
    """Adds year-over-year growth per country: percent change from the last
    earlier non-NULL value, 2 places, NULL when that value is 0 or absent."""
    return gdp.withColumn("gdp_growth_rate", growth_pct("value", ["country"], ["year"]))


def climate_view(weather: DataFrame, mapping: DataFrame, air: DataFrame, gdp: DataFrame) -> DataFrame:
    """Weather readings with country, the city's latest air reading and the
    country's latest GDP."""
    last_air = latest(air.select("city", "timestamp", "aqi", "aqi_category"), ["city"], "timestamp")
    last_gdp = latest(gdp.where(F.col("value").isNotNull())
                      .select("country", "year", "value", "gdp_growth_rate"), ["country"], "year")
    w = weather.join(mapping.select("city", F.col("country_code").alias("country")), "city", "left")
    return (w.join(last_air.withColumnRenamed("timestamp", "air_time"), "city", "left")
            .join(last_gdp.withColumnRenamed("value", "gdp_value"), "country", "left")
            .select("city", "country", F.col("timestamp").alias("weather_time"), "temperature",
                    "temperature_category", "humidity", "high_humidity_flag", "air_time", "aqi",
                    "aqi_category", "year", "gdp_value", "gdp_growth_rate"))


def gdp_per_aqi(view: DataFrame) -> DataFrame:
    """GDP per AQI point, 2 places, highest first."""
    return (view.where(F.col("gdp_value").isNotNull() & F.col("aqi").isNotNull())
            .select("country", "gdp_value", "aqi",
                    F.round(F.try_divide(F.col("gdp_value"), F.col("aqi")), 2).alias("gdp_per_aqi_ratio"))
            .orderBy(F.col("gdp_per_aqi_ratio").desc_nulls_last(), "country"))


def humidity_vs_aqi(view: DataFrame) -> DataFrame:
    """Readings, mean AQI and sample deviation per high-humidity flag."""
    return (view.where(F.col("aqi").isNotNull()).groupBy("high_humidity_flag")
            .agg(F.count(F.lit(1)).alias("cities"), F.round(F.avg("aqi"), 2).alias("avg_aqi"),
                 F.round(F.stddev_samp("aqi"), 2).alias("std_dev_aqi")))


def growth_class(view: DataFrame) -> DataFrame:
    """Sustainable (growth above 0 and AQI at most 50), Unsustainable or Shrinking."""
    g, a = F.col("gdp_growth_rate"), F.col("aqi")
    cls = (F.when((g > 0) & (a <= 50), F.lit("Sustainable Growth"))
           .when((g > 0) & (a > 50), F.lit("Unsustainable Growth"))
           .when(g <= 0, F.lit("Shrinking Economy")).otherwise(F.lit("Unknown")))
    return (view.where(g.isNotNull() & a.isNotNull())
            .select("country", "gdp_growth_rate", "aqi", cls.alias("classification"))
            .orderBy(F.col("gdp_growth_rate").desc(), "country"))


def gdp_by_temperature(view: DataFrame) -> DataFrame:
    """Readings and GDP statistics per temperature band."""
    v = F.col("gdp_value")
    return (view.where(v.isNotNull()).groupBy("temperature_category")
            .agg(F.count(F.lit(1)).alias("num_cities"), F.round(F.avg(v), 2).alias("avg_gdp"),
                 F.round(F.min(v), 2).alias("min_gdp"), F.round(F.max(v), 2).alias("max_gdp"))
            .orderBy(F.col("avg_gdp").desc()))


def clean_growth_cities(view: DataFrame, top: int = 10) -> DataFrame:
    """Cities with AQI at most 50 and positive growth, fastest growth first."""
    return (view.where((F.col("aqi") <= 50) & (F.col("gdp_growth_rate") > 0))
            .select("city", "country", "gdp_growth_rate", "aqi", "temperature_category")
            .orderBy(F.col("gdp_growth_rate").desc(), "city").limit(top))


AIR_PAYLOAD = ("data struct<aqi:bigint, time:struct<s:string>, iaqi:struct<pm25:struct<v:double>, "
               "pm10:struct<v:double>, no2:struct<v:double>, so2:struct<v:double>, co:struct<v:double>, "
               "o3:struct<v:double>>>")
GDP_PAYLOAD = "array<struct<date:string, value:double>>"


def air_readings(raw: DataFrame) -> DataFrame:
    """City air readings (columns ``city`` and ``payload``): AQI and each
    pollutant's value; a missing pollutant is NULL."""
    d = F.col("payload.data")
    return raw.select("city", F.try_to_timestamp(d["time"]["s"]).alias("timestamp"), d["aqi"].alias("aqi"),
                      *[d["iaqi"][p]["v"].alias(p) for p in ("pm25", "pm10", "no2", "so2", "co", "o3")])


def gdp_series(raw: DataFrame, indicator: str = "NY.GDP.MKTP.CD") -> DataFrame:
    """Yearly values of one indicator per country (columns ``country`` and ``payload``)."""
    return (raw.select("country", F.explode("payload").alias("e"))
            .select("country", F.col("e.date").try_cast("bigint").alias("year"), F.col("e.value").alias("value"),
                    F.lit(indicator).alias("indicator")))
