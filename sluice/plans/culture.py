"""Culture: books, artworks and music tracks related through their years and
creator names.

Years come from each source's own field (first publication year, the
artwork's date text read leniently as an integer, the track's release year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import correlated_agg
from sluice.operators.windows import top_n_per_group


def art_year(art: DataFrame) -> Column:
    return F.col("object_date").try_cast("bigint")


def creator_combinations(books: DataFrame, art: DataFrame, music: DataFrame, year: int,
                         top: int = 10) -> DataFrame:
    """Author x visual artist x musician combinations of one year by works, as the
    year-keyed left joins count them: a combination's count is the product of
    each name's rows that year (a source without rows counts once, as ``N/A``).

    The product grows with each factor, so only each source's ``top`` names can
    reach the overall top; three lists of at most ``top`` names are joined.
    """
    def side(df: DataFrame, name: Column, yr: Column, out: str) -> DataFrame:
        counts = (df.where(yr == year).groupBy(F.coalesce(name, F.lit("N/A")).alias(out))
                  .agg(F.count(F.lit(1)).alias(f"{out}_n")).withColumn("year", F.lit(year)))
        best = top_n_per_group(counts, ["year"], [F.col(f"{out}_n").desc(), F.col(out)], top)
        none = (df.sparkSession.range(1).select(F.lit("N/A").alias(out), F.lit(1).cast("bigint").alias(f"{out}_n"),
                                               F.lit(year).alias("year"))
                .join(counts.select("year").distinct(), "year", "left_anti"))
        return best.unionByName(none)

    b = side(books, F.col("author_name"), F.col("first_publish_year"), "author")
    a = side(art, F.col("artist_name"), art_year(art), "visual_artist")
    m = side(music, F.col("artist"), F.year("release_date"), "music_artist")
    combos = b.join(a, "year").join(m, "year")
    return (combos.select("author", "visual_artist", "music_artist",
                          (F.col("author_n") * F.col("visual_artist_n") * F.col("music_artist_n"))
                          .alias("works_released"), "year")
            .orderBy(F.col("works_released").desc(), "author", "visual_artist", "music_artist").limit(top))


def top_medium_by_year(art: DataFrame, since: int = 1950) -> DataFrame:
    """The commonest medium of each year from ``since`` (ties by medium name)."""
    counts = (art.where(art_year(art) >= since).groupBy(art_year(art).alias("year"), "medium")
              .agg(F.count(F.lit(1)).alias("count")))
    return top_n_per_group(counts, ["year"], [F.col("count").desc(), F.col("medium")], 1).orderBy("year")


def cross_medium_names(books: DataFrame, art: DataFrame, music: DataFrame) -> DataFrame:
    """Names that appear in two sources (case-insensitively), per pair of sources."""
    def pair(left: DataFrame, lcol: str, right: DataFrame, rcol: str, label: str) -> DataFrame:
        keys = right.select(F.lower(rcol).alias("__k")).distinct()
        return (left.select(F.col(lcol).alias("name"), F.lower(lcol).alias("__k"))
                .join(keys, "__k", "left_semi").select("name").distinct()
                .withColumn("cross_medium", F.lit(label)))

    return (pair(books, "author_name", music, "artist", "Author & Musician")
            .unionByName(pair(art, "artist_name", music, "artist", "Visual Artist & Musician"))
            .unionByName(pair(books, "author_name", art, "artist_name", "Author & Visual Artist"))
            .orderBy("name", "cross_medium"))


def peak_output_year(books: DataFrame, art: DataFrame, music: DataFrame) -> DataFrame:
    """The year with most books, artworks and tracks together (NULL year is a group)."""
    parts = (books.select(F.col("first_publish_year").alias("year"))
             .unionByName(art.select(art_year(art).alias("year")))
             .unionByName(music.select(F.year("release_date").cast("bigint").alias("year"))))
    return (parts.groupBy("year").agg(F.count(F.lit(1)).alias("total_works"))
            .orderBy(F.col("total_works").desc(), F.col("year").asc_nulls_last()).limit(1))


def books_in_busy_years(books: DataFrame, art: DataFrame, music: DataFrame, top: int = 10) -> DataFrame:
    """Books with the artwork and track counts of their publication year."""
    a = art.select(art_year(art).alias("first_publish_year"))
    m = music.select(F.year("release_date").cast("bigint").alias("first_publish_year"))
    with_art = correlated_agg(books.select("title", "author_name", "first_publish_year"), a,
                              ["first_publish_year"], [F.count(F.lit(1)).alias("artwork_count")],
                              zero_fill=["artwork_count"])
    both = correlated_agg(with_art, m, ["first_publish_year"], [F.count(F.lit(1)).alias("music_count")],
                          zero_fill=["music_count"])
    return (both.select(F.col("title").alias("book_title"), "author_name", "first_publish_year",
                        "artwork_count", "music_count",
                        (F.col("artwork_count") + F.col("music_count")).alias("total_cross_medium_releases"))
            .orderBy(F.col("total_cross_medium_releases").desc(), "book_title").limit(top))


BOOKS_PAYLOAD = ("docs array<struct<key:string, title:string, author_name:array<string>, first_publish_year:bigint, "
                 "language:array<string>>>")
ART_PAYLOAD = ("objectID bigint, title string, artistDisplayName string, medium string, objectDate string, "
               "objectURL string, primaryImage string")
TRACKS_PAYLOAD = ("tracks struct<items:array<struct<id:string, name:string, artists:array<struct<name:string>>, "
                  "album:struct<name:string, release_date:string>, preview_url:string>>>")


def cultural_works(books_raw: DataFrame, art_raw: DataFrame, tracks_raw: DataFrame,
                   since: int = 1950) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Books, artworks and tracks from their search payloads, each with its first
    author or artist; works dated before ``since`` (or undated) are left out."""
    b = books_raw.select(F.explode("payload.docs").alias("d")).select("d.*")
    books = b.select(F.col("key").alias("book_id"), "title", F.get("author_name", 0).alias("author_name"),
                     "first_publish_year", F.get("language", 0).alias("language")) \
        .where(F.col("first_publish_year") >= since)
    a = art_raw.select("payload.*")
    art = a.select(F.col("objectID").alias("object_id"), "title", F.col("artistDisplayName").alias("artist_name"),
                   "medium", F.col("objectDate").alias("object_date"), F.col("objectURL").alias("object_url"),
                   F.col("primaryImage").alias("image_url")) \
        .where(F.col("object_date").try_cast("bigint") >= since)
    t = tracks_raw.select(F.explode("payload.tracks.items").alias("t")).select("t.*")
    release = F.coalesce(F.try_to_date(F.col("album.release_date"), "yyyy-MM-dd"),
                         F.try_to_date(F.col("album.release_date"), "yyyy"))
    tracks = t.select(F.col("id").alias("track_id"), F.col("name").alias("title"),
                      F.get("artists", 0)["name"].alias("artist"), F.col("album.name").alias("album"),
                      release.alias("release_date"), "preview_url") \
        .where(F.year("release_date") >= since)
    return books, art, tracks
