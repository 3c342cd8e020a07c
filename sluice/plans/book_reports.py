"""Reports across the merged bestseller, volume and edition tables.

Catalogue sides are first reduced to one row per ISBN (or per author) and
only then joined to the bestsellers, so a book listed in many weekly lists
or ingested on many days never multiplies another side's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.windows import top_n_per_group
from sluice.plans.books import BookTables


def _volume_per_isbn(volumes: DataFrame) -> DataFrame:
    """Newest-ingested volume row per ISBN (ties by ratings count, then rating; a
    missing ingest date counts as oldest)."""
    pick = F.max_by(F.struct("average_rating", "ratings_count", "page_count", "categories", "title",
                             "published_date"),
                    F.struct("ingest_date", F.coalesce("ratings_count", F.lit(-1)),
                             F.coalesce("average_rating", F.lit(-1.0))))
    return volumes.groupBy("isbn13").agg(pick.alias("v")).select(
        "isbn13", F.col("v.average_rating").alias("average_rating"),
        F.col("v.ratings_count").alias("ratings_count"), F.col("v.page_count").alias("volume_pages"),
        F.col("v.categories").alias("categories"), F.col("v.title").alias("volume_title"),
        F.col("v.published_date").alias("volume_published"))


def _edition_per_isbn(editions: DataFrame) -> DataFrame:
    """Newest-ingested edition row per ISBN (a missing ingest date counts as oldest)."""
    pick = F.max_by(F.struct("number_of_pages", "cover_url", "title", "publish_date"),
                    F.struct("ingest_date"))
    return editions.groupBy("isbn13").agg(pick.alias("e")).select(
        "isbn13", F.col("e.number_of_pages").alias("edition_pages"),
        F.col("e.cover_url").alias("cover_url"))


def _bestseller_per_isbn(bestsellers: DataFrame) -> DataFrame:
    """Per ISBN: title and author of its longest-running entry, peak weeks, best rank, first date."""
    pick = F.max_by(F.struct("title", "author"),
                    F.struct(F.coalesce("weeks_on_list", F.lit(-1)), F.col("bestseller_date")))
    return bestsellers.groupBy("isbn13").agg(
        pick.alias("b"), F.max("weeks_on_list").alias("peak_weeks_on_list"),
        F.min("rank").alias("best_rank"), F.min("bestseller_date").alias("first_listed")).select(
        "isbn13", F.col("b.title").alias("title"), F.col("b.author").alias("author"),
        "peak_weeks_on_list", "best_rank", "first_listed")


def first_positive(*cols: Column) -> Column:
    """The first value that is present and not zero."""
    return F.coalesce(*[F.nullif(c, F.lit(0)) for c in cols])


def bestseller_profiles(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """Bestsellers with their catalogue ratings, page count (the first non-zero of
    the volume's and the edition's) and cover; the ``top`` longest-running."""
    t = BookTables(spark, base_dir)
    joined = (_bestseller_per_isbn(t.bestsellers)
              .join(_volume_per_isbn(t.volumes), "isbn13", "left")
              .join(_edition_per_isbn(t.editions), "isbn13", "left"))
    return (joined.select("isbn13", "title", "author", "peak_weeks_on_list", "best_rank",
                          "first_listed", "average_rating", "ratings_count",
                          first_positive(F.col("volume_pages"), F.col("edition_pages")).alias("page_count"),
                          "categories", "cover_url")
            .orderBy(F.col("peak_weeks_on_list").desc_nulls_last(), F.col("best_rank").asc_nulls_last(),
                     "isbn13")
            .limit(top))


def author_key(col: Column) -> Column:
    return F.lower(F.trim(col))


#: How the catalogues write publication dates, from exact to vague.
DATE_FORMS = ("yyyy-MM-dd", "MMM dd, yyyy", "MMMM d, yyyy", "MMMM yyyy", "yyyy-MM", "yyyy")


def publication_date(text: Column) -> Column:
    """The day a publication date names, the first one of a month or year;
    NULL for other text."""
    return F.coalesce(*(F.try_to_timestamp(F.trim(text), F.lit(form)) for form in DATE_FORMS)).cast("date")


def emerging_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors whose earliest bestseller entry was in its first week on a list,
    with their latest work in each catalogue.

    "Latest" compares the days that the catalogues' publication dates name;
    undated works come last, and ties go to the greater title.
    """
    t = BookTables(spark, base_dir)
    entries = t.bestsellers.where(F.col("author").isNotNull()).withColumn("akey", author_key(F.col("author")))
    first = top_n_per_group(entries, ["akey"], [F.col("bestseller_date").asc_nulls_last(),
                                                F.col("weeks_on_list").asc_nulls_last(),
                                                F.col("list_name"), F.col("isbn13")], 1)
    debut = first.where(F.col("weeks_on_list") == 1).select(
        "akey", F.col("author"), F.col("title").alias("debut_title"),
        F.col("isbn13").alias("debut_isbn13"), F.col("bestseller_date").alias("debut_date"),
        F.col("list_name").alias("debut_list"))
    vol = (t.volumes.select("title", "published_date", F.explode("authors").alias("name"))
           .groupBy(author_key(F.col("name")).alias("akey"))
           .agg(F.max(F.struct(publication_date(F.col("published_date")), "title", "published_date")).alias("v")))
    ed = (t.editions.select("title", "publish_date", F.explode("author_names").alias("name"))
          .groupBy(author_key(F.col("name")).alias("akey"))
          .agg(F.max(F.struct(publication_date(F.col("publish_date")), "title", "publish_date")).alias("e")))
    return (debut.join(vol, "akey", "left").join(ed, "akey", "left")
            .select("author", "debut_title", "debut_isbn13", "debut_date", "debut_list",
                    F.col("v.title").alias("latest_volume_title"),
                    F.col("v.published_date").alias("latest_volume_published"),
                    F.col("e.title").alias("latest_edition_title"),
                    F.col("e.publish_date").alias("latest_edition_published")))


def page_band(pages: Column, width: int = 100) -> Column:
    lo = F.floor(pages / width) * width
    return F.when(pages.isNotNull(), F.concat(lo.cast("string"), F.lit("-"),
                                              (lo + width - 1).cast("string")))


def length_vs_success(spark: SparkSession, base_dir: str, width: int = 100) -> DataFrame:
    """Bestsellers in ``width``-page bands: book count, mean peak weeks on list,
    mean rating.  Page count is the first non-zero of volume and edition; books
    without one form the NULL band."""
    t = BookTables(spark, base_dir)
    books = (_bestseller_per_isbn(t.bestsellers)
             .join(_volume_per_isbn(t.volumes), "isbn13", "left")
             .join(_edition_per_isbn(t.editions), "isbn13", "left")
             .withColumn("pages", first_positive(F.col("volume_pages"), F.col("edition_pages"))))
    return (books.groupBy(page_band(F.col("pages"), width).alias("page_band"),
                          (F.floor(F.col("pages") / width) * width).cast("bigint").alias("band_start"))
            .agg(F.count(F.lit(1)).alias("book_count"),
                 F.avg("peak_weeks_on_list").alias("avg_peak_weeks_on_list"),
                 F.avg("average_rating").alias("avg_rating"),
                 F.count("average_rating").alias("rated_books")))


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("peak_weeks_on_list").alias("w_sum"),
        F.count("peak_weeks_on_list").alias("w_n"), F.sum("average_rating").alias("r_sum"),
        F.count("average_rating").alias("r_n"))


def newcomers_vs_veterans(spark: SparkSession, base_dir: str, newest: int = 3) -> DataFrame:
    """Per catalogue category: the ``newest`` most recently first-listed
    bestsellers against the category's other bestsellers, on peak weeks on list
    and rating.

    Veteran figures are the category totals minus the newcomers', so a
    category holding most books is summed, never sorted as a whole; only the
    few newest per category are ranked (a group-limited window).
    """
    t = BookTables(spark, base_dir)
    books = (_bestseller_per_isbn(t.bestsellers)
             .join(_volume_per_isbn(t.volumes), "isbn13")
             .select("isbn13", "first_listed", "peak_weeks_on_list", "average_rating",
                     F.explode(F.array_distinct("categories")).alias("category")))
    fresh = top_n_per_group(books, ["category"],
                            [F.col("first_listed").desc_nulls_last(), F.col("isbn13")], newest)
    total = _sums(books, ["category"])
    new = _sums(fresh, ["category"]).select(
        "category", *[F.col(c).alias(f"new_{c}") for c in ("n", "w_sum", "w_n", "r_sum", "r_n")])
    j = total.join(new, "category")

    def avg(sum_col: Column, n_col: Column) -> Column:
        return F.try_divide(sum_col.cast("double"), F.nullif(n_col, F.lit(0)))

    return j.select(
        "category", F.col("new_n").alias("newcomer_count"),
        avg(F.col("new_w_sum"), F.col("new_w_n")).alias("newcomer_avg_weeks"),
        avg(F.col("new_r_sum"), F.col("new_r_n")).alias("newcomer_avg_rating"),
        (F.col("n") - F.col("new_n")).alias("veteran_count"),
        avg(F.col("w_sum") - F.coalesce(F.col("new_w_sum"), F.lit(0)), F.col("w_n") - F.col("new_w_n"))
        .alias("veteran_avg_weeks"),
        avg(F.col("r_sum") - F.coalesce(F.col("new_r_sum"), F.lit(0.0)), F.col("r_n") - F.col("new_r_n"))
        .alias("veteran_avg_rating"))
