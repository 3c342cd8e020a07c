"""Books: broker deliveries from three catalogues merged into keyed tables.

Deliveries carry base64 JSON lists: bestseller-list items, catalogue volumes
and library editions.  Each usable delivery is parsed with a declared schema,
exploded into candidate rows, keyed (ISBN-13 plus the table's other key
columns) and merged so that the latest-published candidate of a key wins and
a redelivered message changes nothing.  The batch functions below compute
the merged tables directly from all deliveries; ``sluice.streaming.books``
maintains the same tables incrementally.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import strip_unicode
from sluice.operators.graphs import joined_groups
from sluice.operators.reshape import is_object
from sluice.operators.windows import top_n_per_group
from sluice.session import use_utc
from sluice.sources.tables import read_table
from sluice.streaming.envelopes import decode_envelopes

BESTSELLER_ITEM = (
    "array<struct<rank:bigint, rank_last_week:bigint, weeks_on_list:bigint, publisher:string, "
    "title:string, author:string, primary_isbn13:string, primary_isbn10:string, isbn13:string, "
    "isbns:array<struct<isbn13:string, isbn10:string>>, _bestseller_date:string, "
    "_list_name_from_api:string>>")
VOLUME_ITEM = (
    "array<struct<id:string, volumeInfo:struct<title:string, authors:array<string>, "
    "publishedDate:string, pageCount:bigint, categories:array<string>, averageRating:double, "
    "ratingsCount:bigint, industryIdentifiers:array<struct<type:string, identifier:string>>>, "
    "saleInfo:struct<listPrice:struct<amount:double, currencyCode:string>>, accessInfo:string>>")
EDITION_ITEM = (
    "array<struct<key:string, title:string, isbn_13:array<string>, authors:array<struct<name:string>>, "
    "publish_date:string, number_of_pages:bigint, subjects:array<string>, "
    "cover:struct<small:string, medium:string, large:string>>>")

BESTSELLER_KEY = ("isbn13", "bestseller_date", "list_name", "rank", "ingest_date")
VOLUME_KEY = ("isbn13", "average_rating", "ratings_count", "ingest_date")
EDITION_KEY = ("isbn13", "ingest_date")


def clean_isbn(col: Column) -> Column:
    """ISBN text without hyphens or surrounding blanks; NULL when nothing remains."""
    return F.nullif(F.trim(F.regexp_replace(col, "-", "")), F.lit(""))


def delivered_items(messages: DataFrame) -> DataFrame:
    """One row per element of every delivered list: its ``item_index``, its
    JSON text ``item``, and whether it ``is_object``.

    Elements are told apart before they are read as records, so an odd one
    does not spoil its neighbours.
    """
    decoded = decode_envelopes(messages)
    # Exploding NULL yields no rows, so rejected and non-list payloads drop out
    # without a filter over the decoded columns (which would decode twice).
    is_list = (F.col("status") == "ok") & (F.regexp_extract("payload", r"^\s*(\S)", 1) == "[")
    payload = F.when(is_list, F.col("payload"))
    kinds = F.expr("transform(variant_get(parse_json(__list), '$', 'array<variant>'), "
                   "v -> startswith(schema_of_variant(v), 'OBJECT'))")
    return (decoded.withColumn("__list", payload)
            .select("message_id", "publish_time", "subscription", "data",
                    F.col("attributes.ingest_date").try_cast("date").alias("ingest_date"),
                    F.posexplode(F.arrays_zip(F.from_json("__list", "array<string>").alias("item"),
                                              kinds.alias("is_object"))).alias("item_index", "e"))
            .select("*", "e.item", "e.is_object").drop("e"))


def _record(schema: str) -> Column:
    """The record in ``item``, read by the element type of a list schema."""
    return F.from_json("item", schema.removeprefix("array<")[:-1])


def _items(messages: DataFrame, subscription: str, schema: str) -> DataFrame:
    """One row per JSON object in the usable deliveries of one subscription."""
    return (delivered_items(messages.where(F.col("subscription") == subscription)).where("is_object")
            .select("message_id", "publish_time", "ingest_date", _record(schema).alias("it")))


def _bestseller_isbn(it: Column) -> Column:
    return F.coalesce(clean_isbn(it["primary_isbn13"]), clean_isbn(it["isbn13"]),
                      clean_isbn(F.get(it["isbns"], 0)["isbn13"]))


def _edition_isbn(it: Column) -> Column:
    return F.get(F.filter(F.transform(it["isbn_13"], clean_isbn), lambda x: x.isNotNull()), 0)


def field_inventory(messages: DataFrame) -> DataFrame:
    """Which fields the items of each subscription carry: in how many items, how
    often as JSON null, and on which ingest dates first and last.

    Fields are an item's keys, and ``outer_inner`` for the keys of objects in
    it.  They are read from the items, so new ones show up by themselves, and
    counts are combined before they are shuffled.
    """
    entries = lambda value: F.map_entries(F.try_variant_get(F.when(is_object(value), value), "$", "map<string,variant>"))
    field = lambda name, value: F.struct(name.alias("name"), F.is_variant_null(value).alias("empty"))
    outer = F.transform("keys", lambda e: field(e["key"], e["value"]))
    inner = F.flatten(F.transform("keys", lambda e: F.coalesce(F.transform(
        entries(e["value"]), lambda i: field(F.concat_ws("_", e["key"], i["key"]), i["value"])), F.array())))
    items = (delivered_items(messages).where("is_object")
             .select("subscription", "ingest_date", entries(F.parse_json("item")).alias("keys"))
             .select("subscription", "ingest_date", F.concat(outer, inner).alias("fields")))
    once = F.transform(F.array_distinct("fields.name"), lambda name: F.struct(name.alias("field"), F.exists(
        "fields", lambda f: (f["name"] == name) & f["empty"]).alias("empty")))
    return (items.select("subscription", "ingest_date", F.inline(once)).groupBy("subscription", "field")
            .agg(F.count("*").alias("items"), F.count_if("empty").alias("null_items"),
                 F.min("ingest_date").alias("first_ingest_date"), F.max("ingest_date").alias("last_ingest_date")))


def catalogue_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which JSON fields each book feed delivers, how often and since when."""
    use_utc(spark)
    return field_inventory(read_table(spark, base_dir, "book_messages"))


def quarantined(messages: DataFrame) -> DataFrame:
    """What the catalogue tables can't take in, with the reason and the payload
    for a replay: whole deliveries (``item_index`` NULL) and single items."""
    columns = ["message_id", "publish_time", "subscription", "item_index", "error", "data"]
    isbn = {"nyt-bestsellers": _bestseller_isbn(_record(BESTSELLER_ITEM)),
            "google-books": F.when(F.length(_volume_isbn(_record(VOLUME_ITEM))) == 13, F.lit("ok")),
            "open-library": _edition_isbn(_record(EDITION_ITEM))}
    decoded = decode_envelopes(messages)
    known = F.coalesce(F.col("subscription").isin(*isbn), F.lit(False))
    deliveries = decoded.withColumn("item_index", F.lit(None).cast("int")).withColumn(
        "error", F.when(F.col("status") != "ok", F.col("status")).when(~known, F.lit("unknown_subscription"))
        .when(F.regexp_extract("payload", r"^\s*(\S)", 1) != "[", F.lit("not_list")))
    found = F.coalesce(*(F.when(F.col("subscription") == name, value) for name, value in isbn.items()))
    items = delivered_items(messages.where(known)).withColumn(
        "error", F.when(~F.col("is_object"), F.lit("not_object")).when(found.isNull(), F.lit("no_isbn13")))
    return deliveries.select(columns).unionByName(items.select(columns)).where(F.col("error").isNotNull())


def bestseller_candidates(messages: DataFrame) -> DataFrame:
    """Bestseller-list items keyed by ISBN-13; items without one are skipped."""
    it = F.col("it")
    isbn = _bestseller_isbn(it)
    return (_items(messages, "nyt-bestsellers", BESTSELLER_ITEM)
            .select("message_id", "publish_time", isbn.alias("isbn13"),
                    F.to_date(it["_bestseller_date"]).alias("bestseller_date"),
                    it["_list_name_from_api"].alias("list_name"), it["rank"].alias("rank"),
                    "ingest_date", it["rank_last_week"].alias("rank_last_week"),
                    it["weeks_on_list"].alias("weeks_on_list"), it["title"].alias("title"),
                    it["author"].alias("author"), it["publisher"].alias("publisher"),
                    it["primary_isbn10"].alias("isbn10"))
            .where(F.col("isbn13").isNotNull()))


def _volume_isbn(it: Column) -> Column:
    first13 = F.get(F.filter(it["volumeInfo"]["industryIdentifiers"],
                             lambda x: x["type"] == "ISBN_13"), 0)["identifier"]
    return F.regexp_replace(first13, "-", "")


def volume_candidates(messages: DataFrame) -> DataFrame:
    """Catalogue volumes keyed by their first ISBN-13 identifier (13 characters)."""
    it = F.col("it")
    isbn = _volume_isbn(it)
    return (_items(messages, "google-books", VOLUME_ITEM)
            .select("message_id", "publish_time", isbn.alias("isbn13"),
                    it["volumeInfo"]["averageRating"].alias("average_rating"),
                    it["volumeInfo"]["ratingsCount"].alias("ratings_count"), "ingest_date",
                    it["volumeInfo"]["title"].alias("title"),
                    it["volumeInfo"]["authors"].alias("authors"),
                    it["volumeInfo"]["publishedDate"].alias("published_date"),
                    it["volumeInfo"]["pageCount"].alias("page_count"),
                    it["volumeInfo"]["categories"].alias("categories"),
                    it["saleInfo"]["listPrice"]["amount"].alias("list_price_amount"),
                    it["accessInfo"].alias("access_info"))
            .where(F.length("isbn13") == 13))


def edition_candidates(messages: DataFrame) -> DataFrame:
    """Library editions keyed by their first non-empty ISBN-13, with a cover fallback."""
    it = F.col("it")
    isbn = _edition_isbn(it)
    names = F.filter(F.transform(it["authors"], lambda a: a["name"]), lambda n: n.isNotNull())
    return (_items(messages, "open-library", EDITION_ITEM)
            .select("message_id", "publish_time", isbn.alias("isbn13"), "ingest_date",
                    it["title"].alias("title"),
                    F.when(F.size(names) > 0, names).alias("author_names"),
                    it["publish_date"].alias("publish_date"),
                    it["number_of_pages"].alias("number_of_pages"),
                    it["subjects"].alias("subjects"),
                    F.coalesce(it["cover"]["large"], it["cover"]["medium"], it["cover"]["small"])
                    .alias("cover_url"))
            .where(F.col("isbn13").isNotNull()))


def latest_per_key(candidates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per key (NULL equal to NULL): the candidate of the latest-published message.

    Grouping treats NULL keys as equal, which is the merge's NULL-safe match;
    ``max_by`` is combined map-side, so a key repeated in every delivery costs
    one row per task before the shuffle.
    """
    value_cols = [c for c in candidates.columns if c not in keys and c not in ("message_id", "publish_time")]
    order = F.struct("publish_time", "message_id")
    return (candidates.groupBy(*keys)
            .agg(F.max_by(F.struct(*value_cols), order).alias("__v"))
            .select(*keys, *[F.col("__v").getField(c).alias(c) for c in value_cols]))


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "book_messages")


def decode_book_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivery classified as usable or rejected, with its item count."""
    decoded = decode_envelopes(_messages(spark, base_dir))
    return decoded.select("message_id", "publish_time", "subscription", "status", "items")


def bestsellers_table(messages: DataFrame) -> DataFrame:
    return latest_per_key(bestseller_candidates(messages), BESTSELLER_KEY)


def volumes_table(messages: DataFrame) -> DataFrame:
    return latest_per_key(volume_candidates(messages), VOLUME_KEY)


def editions_table(messages: DataFrame) -> DataFrame:
    return latest_per_key(edition_candidates(messages), EDITION_KEY)


def upsert_bestsellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bestsellers table after merging every delivery."""
    return bestsellers_table(_messages(spark, base_dir))


def upsert_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The volumes table after merging every delivery."""
    return volumes_table(_messages(spark, base_dir))


def upsert_editions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The editions table after merging every delivery."""
    return editions_table(_messages(spark, base_dir))


class BookTables:
    """The three merged catalogue tables of one run, each built on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.messages = _messages(spark, base_dir)

    @cached_property
    def bestsellers(self) -> DataFrame:
        return bestsellers_table(self.messages)

    @cached_property
    def volumes(self) -> DataFrame:
        return volumes_table(self.messages)

    @cached_property
    def editions(self) -> DataFrame:
        return editions_table(self.messages)


def catalogue_isbn_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ISBN held by any catalogue, with which catalogues hold it."""
    t = BookTables(spark, base_dir)
    tagged = (t.bestsellers.select("isbn13", F.lit(1).alias("b"), F.lit(0).alias("v"), F.lit(0).alias("e"))
              .unionByName(t.volumes.select("isbn13", F.lit(0).alias("b"), F.lit(1).alias("v"),
                                            F.lit(0).alias("e")))
              .unionByName(t.editions.select("isbn13", F.lit(0).alias("b"), F.lit(0).alias("v"),
                                             F.lit(1).alias("e"))))
    return tagged.groupBy("isbn13").agg(
        (F.max("b") == 1).alias("in_bestsellers"), (F.max("v") == 1).alias("in_volumes"),
        (F.max("e") == 1).alias("in_editions"))


def book_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bestselling books with a catalogue price, a web reader link or an EPUB."""
    t = BookTables(spark, base_dir)
    best = t.bestsellers.select("isbn13", "title").distinct()
    vols = t.volumes.select("isbn13", "average_rating", "ratings_count", "ingest_date",
                            "list_price_amount", "access_info")
    return best.join(vols, "isbn13").select(
        "isbn13", "title", "average_rating", "ratings_count", "ingest_date",
        F.col("list_price_amount").isNotNull().alias("has_price"),
        F.get_json_object("access_info", "$.webReaderLink").isNotNull().alias("has_web_reader"),
        F.coalesce(F.get_json_object("access_info", "$.epub.isAvailable") == "true", F.lit(False))
        .alias("epub_available"))


def genre_books(spark: SparkSession, base_dir: str, genre: str = "fiction", top: int = 100) -> DataFrame:
    """Bestsellers whose catalogue categories contain a genre word, by weeks on list."""
    t = BookTables(spark, base_dir)
    word = genre.lower()
    matching = (t.volumes.where(F.exists("categories", lambda c: F.contains(F.lower(c), F.lit(word))))
                .select("isbn13").distinct())
    best = t.bestsellers.join(matching, "isbn13", "left_semi")
    peak = top_n_per_group(best, ["isbn13"], [F.col("weeks_on_list").desc(), F.col("list_name"),
                                              F.col("bestseller_date")], 1)
    return (peak.select("isbn13", "title", "author", F.col("weeks_on_list").alias("max_weeks_on_list"))
            .orderBy(F.col("max_weeks_on_list").desc(), "isbn13").limit(top))


DEFAULT_BOOKS_AS_OF = dt.date(2025, 5, 25)


def pending_book_isbns(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_BOOKS_AS_OF,
                       max_age_days: int = 7) -> DataFrame:
    """Bestseller ISBNs without a catalogue volume ingested in the ``max_age_days`` before ``as_of``."""
    t = BookTables(spark, base_dir)
    keys = t.bestsellers.select("isbn13").distinct()
    seen = (t.volumes.where(F.col("ingest_date") <= F.lit(as_of))
            .groupBy("isbn13").agg(F.max("ingest_date").alias("last_ingest_date")))
    fresh_from = as_of - dt.timedelta(days=max_age_days)
    return (keys.join(seen, "isbn13", "left")
            .where(F.col("last_ingest_date").isNull() | (F.col("last_ingest_date") <= F.lit(fresh_from)))
            .select("isbn13", "last_ingest_date"))


def volume_price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of a book's catalogue list price from one ingest date to the next.

    Each currency has its own series.  A date's price is the one published
    last, the highest of those published at once; dates without a price are
    passed over.
    """
    price = F.col("it")["saleInfo"]["listPrice"]
    prices = (_items(_messages(spark, base_dir), "google-books", VOLUME_ITEM)
              .select("publish_time", "ingest_date", _volume_isbn(F.col("it")).alias("isbn13"),
                      price["currencyCode"].alias("currency_code"), price["amount"].alias("price"))
              .where((F.length("isbn13") == 13) & F.col("ingest_date").isNotNull() & F.col("price").isNotNull())
              .groupBy("isbn13", "currency_code", "ingest_date")
              .agg(F.max(F.struct("publish_time", "price"))["price"].alias("price")))
    series = Window.partitionBy("isbn13", "currency_code").orderBy("ingest_date")
    return (prices.withColumn("previous_date", F.lag("ingest_date").over(series))
            .withColumn("previous_price", F.lag("price").over(series))
            .where(F.col("price") != F.col("previous_price"))
            .select("isbn13", "currency_code", "ingest_date", "previous_date", "previous_price", "price",
                    F.round(F.col("price") - F.col("previous_price"), 2).alias("price_change")))


def works(records: DataFrame) -> DataFrame:
    """Which ``isbn13`` are editions of one work: records (``isbn13``, ``title``,
    ``names``) with the same title and an author in common, directly or through
    others.  Case and outer white space don't matter; blank texts match nothing.
    """
    plain = lambda text: F.nullif(F.lower(strip_unicode(text)), F.lit(""))
    credits = records.select("isbn13", plain(F.col("title")).alias("title"), F.explode("names").alias("name"))
    credits = credits.select("isbn13", F.struct("title", plain(F.col("name")).alias("name")).alias("credit")).where(
        "credit.title is not null and credit.name is not null")
    found = (records.select("isbn13").distinct().join(joined_groups(credits, "isbn13", "credit"), "isbn13", "left")
             .select("isbn13", F.coalesce("root", "isbn13").alias("work_id")))
    return found.join(found.groupBy("work_id").agg(F.count("*").alias("work_isbns")), "work_id").select(
        "isbn13", "work_id", "work_isbns")


def catalogue_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ISBNs are editions of the same work, across all three catalogues."""
    messages = _messages(spark, base_dir)
    return works(bestseller_candidates(messages).select("isbn13", "title", F.array("author").alias("names"))
                 .union(volume_candidates(messages).select("isbn13", "title", "authors"))
                 .union(edition_candidates(messages).select("isbn13", "title", "author_names")))
