"""Local business: ticketed events, city forecasts and businesses, and where
events, ratings, reviews and weather meet.

Category lists are stored comma-joined and split on commas with the blanks
trimmed, so a category never differs only by a leading space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import proximity_join

EVENTS_PAYLOAD = ("_embedded struct<events:array<struct<name:string, postalCode:string, "
                  "dates:struct<start:struct<dateTime:string>, end:struct<dateTime:string>>, "
                  "_embedded:struct<venues:array<struct<postalCode:string>>>>>>")
FORECAST_PAYLOAD = ("city struct<name:string, country:string, coord:struct<lat:double, lon:double>>, "
                    "list array<struct<dt_txt:string, main:struct<temp:double, humidity:bigint, pressure:bigint>, "
                    "weather:array<struct<main:string, description:string>>, wind:struct<speed:double>>>")
BUSINESS_PAYLOAD = ("businesses array<struct<name:string, rating:double, review_count:bigint, "
                    "categories:array<struct<title:string>>, location:struct<display_address:array<string>, "
                    "city:string, state:string, zip_code:string>, coordinates:struct<latitude:double, "
                    "longitude:double>, price:string, is_closed:boolean>>")


def ticketed_events(raw: DataFrame) -> DataFrame:
    """Events with the first venue's postal code (the event's own when no venue has one)."""
    e = raw.select(F.explode("payload._embedded.events").alias("e"))
    venue_zip = F.get(F.col("e._embedded.venues"), 0)["postalCode"]
    return e.select(F.col("e.name").alias("name"),
                    F.coalesce(venue_zip, F.col("e.postalCode")).alias("postalCode"),
                    F.try_to_timestamp(F.col("e.dates.start.dateTime")).alias("startDateTime"),
                    F.try_to_timestamp(F.col("e.dates.end.dateTime")).alias("endDateTime"))


def forecasts(raw: DataFrame) -> DataFrame:
    """One row per forecast entry, with the city's coordinates and first condition."""
    p = raw.select("payload.city", F.explode("payload.list").alias("x"))
    first = F.get(F.col("x.weather"), 0)
    return p.select(F.col("city.name").alias("city"), F.col("city.country").alias("country"),
                    F.col("city.coord.lat").alias("latitude"), F.col("city.coord.lon").alias("longitude"),
                    first["main"].alias("weather_main"), first["description"].alias("weather_desc"),
                    F.col("x.main.temp").alias("temperature"), F.col("x.main.humidity").alias("humidity"),
                    F.col("x.main.pressure").alias("pressure"), F.col("x.wind.speed").alias("wind_speed"),
                    F.try_to_timestamp(F.col("x.dt_txt")).alias("timestamp"))


def businesses(raw: DataFrame) -> DataFrame:
    """Businesses with comma-joined categories, joined address, price '' and closed false by default."""
    b = raw.select(F.explode("payload.businesses").alias("b"))
    return b.select(
        F.col("b.name").alias("name"), F.col("b.rating").alias("rating"),
        F.col("b.review_count").alias("review_count"),
        F.array_join(F.transform("b.categories", lambda c: c["title"]), ",").alias("categories"),
        F.array_join(F.col("b.location.display_address"), " ").alias("address"),
        F.col("b.location.city").alias("city"), F.col("b.location.state").alias("state"),
        F.col("b.location.zip_code").alias("zip_code"),
        F.col("b.coordinates.latitude").alias("latitude"), F.col("b.coordinates.longitude").alias("longitude"),
        F.coalesce(F.col("b.price"), F.lit("")).alias("price"),
        F.coalesce(F.col("b.is_closed"), F.lit(False)).alias("is_closed"))


def _categories(biz: DataFrame) -> DataFrame:
    return (biz.withColumn("category", F.explode(F.split("categories", ",")))
            .withColumn("category", F.trim("category")).where(F.col("category") != ""))


def event_hotspots(events: DataFrame, biz: DataFrame, top: int = 5) -> DataFrame:
    """Postal codes by event rows after the left join to businesses on the code
    (each event counted once per business there, at least once), beside the
    plain event count.  Computed from per-code counts, not from the pairs."""
    ev = events.groupBy(F.col("postalCode").alias("zip")).agg(F.count(F.lit(1)).alias("events"))
    bz = biz.groupBy(F.col("zip_code").alias("zip")).agg(F.count(F.lit(1)).alias("businesses"))
    j = ev.join(bz, "zip", "left")
    return (j.select("zip", (F.col("events") * F.greatest(F.coalesce("businesses", F.lit(0)), F.lit(1)))
                     .alias("event_count"), F.col("events").alias("true_event_count"))
            .orderBy(F.col("event_count").desc(), F.col("zip").asc_nulls_last()).limit(top))


def opportunity_score(events: DataFrame, rating: float = 5.0, top: int = 5) -> DataFrame:
    """Postal codes by event count times a constant rating."""
    return (events.where(F.col("postalCode").isNotNull()).groupBy(F.col("postalCode").alias("zip"))
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select("zip", "event_count", F.lit(round(rating, 2)).alias("avg_rating"),
                    (F.col("event_count") * F.lit(round(rating, 2))).alias("opportunity_score"))
            .orderBy(F.col("opportunity_score").desc(), "zip").limit(top))


def category_distribution(biz: DataFrame, top: int = 10) -> DataFrame:
    """Categories by distinct business names."""
    return (_categories(biz).groupBy("category").agg(F.count_distinct("name").alias("num_businesses"))
            .orderBy(F.col("num_businesses").desc(), "category").limit(top))


def category_ratings(biz: DataFrame, min_businesses: int = 5, top: int = 10) -> DataFrame:
    """Mean rating and population deviation per category with enough businesses."""
    return (_categories(biz).groupBy("category")
            .agg(F.count(F.lit(1)).alias("num_businesses"), F.round(F.avg("rating"), 2).alias("avg_rating"),
                 F.round(F.stddev_pop("rating"), 2).alias("rating_stddev"))
            .where(F.col("num_businesses") >= min_businesses)
            .orderBy(F.col("avg_rating").desc(), F.col("num_businesses").desc(), "category").limit(top))


def category_reviews_weather(biz: DataFrame, weather: DataFrame, min_rows: int = 3, top: int = 10) -> DataFrame:
    """Mean review count by category and the temperature of forecasts within 0.1
    degrees (a box), counting every business-forecast match."""
    cats = _categories(biz).select("category", "review_count", "latitude", "longitude")
    obs = weather.select(F.col("latitude").alias("obs_latitude"), F.col("longitude").alias("obs_longitude"),
                         "temperature")
    near = proximity_join(cats, obs, tol=0.1)
    return (near.groupBy(F.col("category").alias("business_category"), "temperature")
            .agg(F.count(F.lit(1)).alias("num_businesses"),
                 F.round(F.avg("review_count"), 1).alias("avg_review_count"))
            .where(F.col("num_businesses") >= min_rows)
            .orderBy(F.col("avg_review_count").desc(), F.col("num_businesses").desc(), "business_category")
            .limit(top))
