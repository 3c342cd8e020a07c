"""Firearm incidents: a city GeoJSON feed, a city complaint feed and national
annual counts conformed into one table, and the trend questions on it.

Ids are derived from the record (its own number when the feed has one, else
a hash of the record), so reloading a feed produces the same ids.  Missing
text stays NULL rather than becoming the text ``None``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.sets import union_sources
from sluice.operators.windows import top_n_per_group

DC_PAYLOAD = ("features array<struct<properties:struct<DATETIME:string, TYPE:string, SOURCE:string, "
              "LATITUDE:string, LONGITUDE:string>>>")
NYC_PAYLOAD = ("array<struct<cmplnt_num:string, cmplnt_fr_dt:string, cmplnt_fr_tm:string, pd_desc:string, "
               "boro_nm:string, latitude:string, longitude:string>>")
CDC_PAYLOAD = "array<struct<period:string, intent:string, name:string>>"

CITY_FEEDS = ("New York City", "Washington DC")
NATIONAL = "CDC State-Level"


def _row_hash(*cols) -> Column:
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]), 256)


def incidents(dc: DataFrame, nyc: DataFrame, cdc: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One table of incidents from the three feeds (``payload`` columns); annual
    national rows are dated 1 January of their year."""
    p = dc.select(F.explode("payload.features").alias("f")).select("f.properties.*")
    ts = F.try_to_timestamp(F.col("DATETIME"))
    dc_rows = p.select(
        F.concat(F.lit("dc_"), _row_hash(*[F.col(c) for c in p.columns])).alias("incident_id"),
        F.lit("Washington DC").alias("city"), F.to_date(ts).alias("incident_date"),
        F.date_format(ts, "HH:mm:ss").alias("incident_time"), F.col("TYPE").alias("description"),
        F.col("SOURCE").alias("location"), F.col("LATITUDE").try_cast("double").alias("latitude"),
        F.col("LONGITUDE").try_cast("double").alias("longitude"), F.lit("DC ArcGIS").alias("source_dataset"))
    n = nyc.select(F.explode("payload").alias("r")).select("r.*")
    clock = F.try_to_timestamp(F.col("cmplnt_fr_tm"), F.lit("HH:mm:ss"))
    nyc_rows = n.select(
        F.concat(F.lit("nyc_"), F.coalesce(F.col("cmplnt_num"), _row_hash(*[F.col(c) for c in n.columns])))
        .alias("incident_id"),
        F.lit("New York City").alias("city"),
        F.to_date(F.try_to_timestamp(F.col("cmplnt_fr_dt"))).alias("incident_date"),
        F.date_format(clock, "HH:mm:ss").alias("incident_time"), F.col("pd_desc").alias("description"),
        F.col("boro_nm").alias("location"), F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"), F.lit("NYC Socrata").alias("source_dataset"))
    c = cdc.select(F.explode("payload").alias("r")).select("r.*")
    cdc_rows = c.select(
        F.concat(F.lit("cdc_"), _row_hash(F.col("period"), F.col("intent"), F.col("name"))).alias("incident_id"),
        F.lit("National").alias("city"),
        F.try_to_date(F.concat(F.col("period"), F.lit("-01-01")), "yyyy-MM-dd").alias("incident_date"),
        F.lit(None).cast("string").alias("incident_time"), F.col("intent").alias("description"),
        F.col("name").alias("location"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.lit(NATIONAL).alias("source_dataset"))
    rows = union_sources({"dc": dc_rows, "nyc": nyc_rows, "cdc": cdc_rows}, tag="__feed").drop("__feed")
    return rows.withColumn("loaded_at", F.lit(loaded_at))


def monthly_incidents(df: DataFrame, start: dt.date = dt.date(2020, 1, 1),
                      end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Incidents per city and month within [start, end]."""
    return (df.where(F.col("city").isNotNull() & F.col("incident_date").between(F.lit(start), F.lit(end)))
            .groupBy("city", F.date_format("incident_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("incident_count")).orderBy("city", "month"))


def top_locations(df: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` locations with most incidents in each city (ties by location)."""
    counts = (df.where(F.col("city").isNotNull() & F.col("location").isNotNull())
              .groupBy("city", "location").agg(F.count(F.lit(1)).alias("total_incidents")))
    return top_n_per_group(counts, ["city"], [F.col("total_incidents").desc(), F.col("location")], top)


def weekend_incidents(df: DataFrame) -> DataFrame:
    """Incidents per city on weekdays and on weekends (Sunday and Saturday)."""
    kind = F.when(F.dayofweek("incident_date").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (df.where(F.col("city").isNotNull()).groupBy("city", kind.alias("day_type"))
            .agg(F.count(F.lit(1)).alias("total")).orderBy("city", "day_type"))


def national_types(df: DataFrame, top: int = 10) -> DataFrame:
    """The commonest descriptions in the national feed."""
    return (df.where(F.col("source_dataset") == NATIONAL).groupBy("description")
            .agg(F.count(F.lit(1)).alias("case_count"))
            .orderBy(F.col("case_count").desc(), "description").limit(top))


def city_to_national(df: DataFrame) -> DataFrame:
    """Per year: city-feed rows, national rows and their ratio (3 places)."""
    year = F.year("incident_date").alias("year")
    city = (df.where(F.col("city").isin(*CITY_FEEDS)).groupBy(year)
            .agg(F.count(F.lit(1)).alias("city_total")))
    nat = (df.where(F.col("source_dataset") == NATIONAL).groupBy(year)
           .agg(F.count(F.lit(1)).alias("national_total")))
    return (nat.join(city, "year")
            .select("year", "city_total", "national_total",
                    F.round(F.col("city_total") / F.col("national_total"), 3).alias("contribution_ratio"))
            .orderBy("year"))
