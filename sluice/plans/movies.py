"""Movies: now-playing and top-rated lists with genre names, ratings by
source and streaming sources, and the questions on them.

Per-movie API lookups become joins and map lookups: genre ids are named
through a genre table (a broadcast map of a bounded list), ratings are
picked out of the ratings list by source, and streaming sources are reshaped
in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.reshape import pick

MOVIE_PAYLOAD = ("array<struct<tmdb_id:bigint, title:string, release_date:string, popularity:string, "
                 "vote_average:string, vote_count:bigint, genre_ids:array<bigint>, imdbRating:string, "
                 "BoxOffice:string, Awards:string, Ratings:array<struct<Source:string, Value:string>>, "
                 "watchmode_sources:array<struct<id:bigint, name:string, type:string, region:string, "
                 "web_url:string>>, has_streaming:boolean, overview:string>>")


def genre_names(ids: Column, genres: dict[int, str]) -> Column:
    """Names of genre ids, order kept, unknown ids dropped."""
    lookup = F.create_map(*[x for k, v in sorted(genres.items()) for x in (F.lit(int(k)), F.lit(v))])
    return F.filter(F.transform(ids, lambda i: F.try_element_at(lookup, i)), lambda n: n.isNotNull())


def movies(raw: DataFrame, genres: dict[int, str], now_playing: bool = True) -> DataFrame:
    """Typed movies from a list payload (``payload``); ratings text read leniently."""
    m = raw.select(F.explode("payload").alias("m")).select("m.*")
    out = m.select(
        F.coalesce(F.col("tmdb_id").cast("string"), F.lit("")).alias("movie_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.try_to_date(F.col("release_date"), "yyyy-MM-dd").alias("release_date"),
        F.col("popularity").try_cast("double").alias("popularity"),
        F.col("vote_average").try_cast("double").alias("vote_average"), "vote_count",
        genre_names(F.coalesce(F.col("genre_ids"), F.array().cast("array<bigint>")), genres).alias("genres"),
        F.coalesce(F.col("overview"), F.lit("")).alias("overview"),
        F.coalesce(F.col("BoxOffice"), F.lit("")).alias("box_office"),
        F.col("imdbRating").try_cast("double").alias("imdb_rating"),
        F.coalesce(pick(F.col("Ratings"), "Source", "Rotten Tomatoes", "Value"), F.lit(""))
        .alias("rotten_tomatoes_rating"),
        F.coalesce(pick(F.col("Ratings"), "Source", "Metacritic", "Value"), F.lit("")).alias("metacritic_rating"),
        F.coalesce(F.col("Awards"), F.lit("")).alias("awards"),
        F.coalesce(F.transform("watchmode_sources", lambda s: F.struct(
            s["id"].alias("source_id"), s["name"].alias("source_name"), s["type"].alias("type"),
            s["region"].alias("region"), s["web_url"].alias("web_url"))),
            F.array().cast("array<struct<source_id:bigint, source_name:string, type:string, "
                           "region:string, web_url:string>>")).alias("streaming_sources"),
        F.coalesce(F.col("has_streaming"), F.lit(False)).alias("has_streaming"))
    return out if now_playing else out.drop("streaming_sources", "has_streaming")


def genre_mix(now_playing: DataFrame, top_rated: DataFrame) -> DataFrame:
    """Genre counts in each list."""
    both = (now_playing.select(F.lit("Now Playing").alias("movie_group"), F.explode("genres").alias("genre"))
            .unionByName(top_rated.select(F.lit("Top Rated").alias("movie_group"),
                                          F.explode("genres").alias("genre"))))
    return (both.groupBy("movie_group", "genre").agg(F.count(F.lit(1)).alias("genre_count"))
            .orderBy("movie_group", F.col("genre_count").desc(), "genre"))


def money_value(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\$", ""), ",", "").try_cast("double")


def box_office_vs_rating(now_playing: DataFrame) -> DataFrame:
    """Movies with a rating and positive parsed box office."""
    v = money_value(F.col("box_office"))
    return (now_playing.where(F.col("imdb_rating").isNotNull() & F.col("box_office").isNotNull() & (v > 0))
            .select("title", "imdb_rating", v.alias("box_office_value")))


def streaming_breadth(now_playing: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean number of streaming sources of movies released in the year before ``as_of`` that have any."""
    return (now_playing.where((F.col("release_date") >= F.lit(as_of - dt.timedelta(days=365)))
                              & (F.size("streaming_sources") > 0))
            .agg(F.avg(F.size("streaming_sources")).alias("avg_platforms")))


def award_genres(top_rated: DataFrame) -> DataFrame:
    """Genre counts of movies whose awards field is present (``N/A`` and '' count)."""
    return (top_rated.where(F.col("awards").isNotNull())
            .select(F.explode("genres").alias("genre")).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("award_winning_movie_count"))
            .orderBy(F.col("award_winning_movie_count").desc(), "genre"))


def rating_by_decade(top_rated: DataFrame) -> DataFrame:
    """Mean rating per release decade (1970s..2020s), else Other."""
    y = F.year("release_date")
    decade = (F.when(y.between(1970, 1979), "1970s").when(y.between(1980, 1989), "1980s")
              .when(y.between(1990, 1999), "1990s").when(y.between(2000, 2009), "2000s")
              .when(y.between(2010, 2019), "2010s").when(y >= 2020, "2020s").otherwise("Other"))
    return (top_rated.where(F.col("imdb_rating").isNotNull()).groupBy(decade.alias("decade"))
            .agg(F.avg("imdb_rating").alias("avg_imdb_rating")).orderBy("decade"))
