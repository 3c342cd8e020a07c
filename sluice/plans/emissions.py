"""Emissions: state weather snapshots, electricity carbon estimates and
emissions by fuel, and the questions that relate them.

Weather and carbon rows meet on the lower-cased state.  Every question asked
of that join is an average or a count, so each side is aggregated per state
first and the per-state figures are combined exactly as the row-by-row join
would weight them, without building every weather-by-carbon pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEATHER_PAYLOAD = ("array<struct<state:string, city:string, weather:struct<dt:bigint, "
                   "main:struct<temp:double, feels_like:double, humidity:bigint, pressure:bigint>, "
                   "weather:array<struct<main:string, description:string>>, "
                   "wind:struct<speed:double, deg:bigint>, clouds:struct<all:bigint>, visibility:bigint>>>")
FUEL_PAYLOAD = ("array<struct<period:string, stateid:string, fuelid:string, fuelDescription:string, "
                "`co2-thousand-metric-tons`:string>>")


def weather_snapshot(raw: DataFrame) -> DataFrame:
    """Current-conditions payloads as rows; the first ``weather`` entry gives the condition."""
    e = raw.select(F.explode("payload").alias("e"))
    first = F.get(F.col("e.weather.weather"), 0)
    return e.select(
        F.col("e.state").alias("state"), F.col("e.city").alias("city"),
        F.timestamp_seconds(F.col("e.weather.dt")).alias("datetime"),
        F.col("e.weather.main.temp").alias("temp_celsius"),
        F.col("e.weather.main.feels_like").alias("feels_like_celsius"),
        F.col("e.weather.main.humidity").alias("humidity_percent"),
        F.col("e.weather.main.pressure").alias("pressure_hpa"),
        first["main"].alias("weather_main"), first["description"].alias("weather_description"),
        F.col("e.weather.wind.speed").alias("wind_speed_mps"), F.col("e.weather.wind.deg").alias("wind_deg"),
        F.col("e.weather.clouds.all").alias("cloud_percent"), F.col("e.weather.visibility").alias("visibility_m"))


def fuel_emissions(raw: DataFrame) -> DataFrame:
    """Emissions by state, year and fuel; numbers read leniently."""
    r = raw.select(F.explode("payload").alias("r"))
    return r.select(F.col("r.stateid").alias("state"), F.col("r.period").try_cast("bigint").alias("year"),
                    F.col("r.fuelid").alias("fuel_type"), F.col("r.fuelDescription").alias("fuel_description"),
                    F.col("r.`co2-thousand-metric-tons`").try_cast("double").alias("co2_thousand_mt"))


def emission_summary(fuel: DataFrame) -> DataFrame:
    """Coal, gas, petroleum, other and total emissions per state and year."""
    f, v = F.lower("fuel_type"), F.col("co2_thousand_mt")

    def part(code: str) -> Column:
        return F.sum(F.when(f == code, v).otherwise(F.lit(0.0)))

    return fuel.groupBy("state", "year").agg(
        part("coal").alias("coal_emissions"), part("ng").alias("gas_emissions"),
        part("pet").alias("petroleum_emissions"), part("oth").alias("other_emissions"),
        F.sum(v).alias("total_emissions"))


def _intensity() -> Column:
    return F.try_divide(F.col("carbon_kg"), F.col("electricity_value_mwh"))


def temperature_vs_intensity(weather: DataFrame, carbon: DataFrame) -> DataFrame:
    """Per state present in both feeds: mean temperature and mean kg per MWh."""
    w = weather.groupBy(F.lower("state").alias("key")).agg(
        F.first("state").alias("state"), F.avg("temp_celsius").alias("avg_temp"))
    c = carbon.groupBy(F.lower("state").alias("key")).agg(F.avg(_intensity()).alias("kg_per_mwh"))
    return (w.join(c, "key").select("state", "avg_temp", "kg_per_mwh")
            .orderBy(F.col("kg_per_mwh").desc_nulls_last(), "state"))


def coal_share(summary: DataFrame, top: int = 10) -> DataFrame:
    """State-years with the highest coal share of total emissions."""
    return (summary.where(F.col("total_emissions") > 0)
            .select("state", "year", "coal_emissions", "total_emissions",
                    F.round(F.col("coal_emissions") / F.col("total_emissions") * 100, 2).alias("coal_percent"))
            .orderBy(F.col("coal_percent").desc(), "state", "year").limit(top))


def intensity_deviation(carbon: DataFrame) -> DataFrame:
    """Each state's mean kg per MWh minus the national mean over all estimates.

    The national mean is a window over one row per state (sums and counts),
    never a second pass over the estimates."""
    per = carbon.groupBy("state").agg(F.sum(_intensity()).alias("s"), F.count(_intensity()).alias("n"))
    everything = Window.partitionBy()
    national = F.sum("s").over(everything) / F.sum("n").over(everything)
    return (per.withColumn("nat", national)
            .select("state", F.round(F.col("s") / F.col("n"), 2).alias("state_avg"),
                    F.round("nat", 2).alias("national_avg"),
                    F.round(F.col("s") / F.col("n") - F.col("nat"), 2).alias("deviation"))
            .orderBy(F.col("deviation").desc_nulls_last(), "state"))


def clear_sky_emissions(weather: DataFrame, carbon: DataFrame) -> DataFrame:
    """Per state, as the weather-by-carbon join on the state counts them: clear
    pairs, mean carbon over all pairs and over clear pairs.

    Each carbon row pairs with every weather row of its state, so the pair
    counts are products of per-state counts and the means are the carbon means.
    """
    w = weather.groupBy(F.lower("state").alias("key")).agg(
        F.first("state").alias("state"), F.count_if(F.col("weather_main") == "Clear").alias("clear"))
    c = carbon.groupBy(F.lower("state").alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("carbon_kg").alias("avg_kg"))
    j = w.join(c, "key")
    return (j.select("state", (F.col("clear") * F.col("rows")).alias("clear_days"),
                     F.col("avg_kg").alias("avg_emission_all_days"),
                     F.when(F.col("clear") > 0, F.col("avg_kg")).alias("avg_emission_clear_days"))
            .orderBy(F.col("avg_emission_clear_days").asc_nulls_first(), "state"))


def top_coal_history(summary: DataFrame, top: int = 5) -> DataFrame:
    """Every year of the ``top`` states by total coal emissions."""
    leaders = (summary.groupBy("state").agg(F.sum("coal_emissions").alias("c"))
               .orderBy(F.col("c").desc(), "state").limit(top))
    return (summary.join(leaders.select("state"), "state", "left_semi")
            .select("state", "year", "coal_emissions").orderBy("state", "year"))
