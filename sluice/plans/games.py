"""Games: store deals, trading cards and characters, renamed and typed, with
the catalogue questions on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEALS_PAYLOAD = ("array<struct<title:string, normalPrice:string, salePrice:string, savings:string, "
                 "steamRatingPercent:string, storeID:string, dealID:string>>")
CARDS_PAYLOAD = ("cards array<struct<name:string, manaCost:string, cmc:double, type:string, colors:array<string>, "
                 "power:string, toughness:string, rarity:string, setName:string, imageUrl:string>>")
CHARACTERS_PAYLOAD = ("data array<struct<name:string, films:array<string>, tvShows:array<string>, "
                      "videoGames:array<string>, sourceUrl:string, imageUrl:string>>")
DEAL_URL = "https://www.cheapshark.com/redirect?dealID="


def game_deals(raw: DataFrame) -> DataFrame:
    """Deals with decimal prices (two places), rating text kept, and the redirect URL."""
    d = raw.select(F.explode("payload").alias("d")).select("d.*")
    money = "decimal(7,2)"
    return d.select("title", F.col("normalPrice").try_cast(money).alias("normal_price"),
                    F.col("salePrice").try_cast(money).alias("sale_price"),
                    F.col("savings").try_cast(money).alias("savings"),
                    F.col("steamRatingPercent").alias("steam_rating"), F.col("storeID").alias("store_id"),
                    F.concat(F.lit(DEAL_URL), F.coalesce(F.col("dealID"), F.lit("None"))).alias("deal_url"))


def mtg_cards(raw: DataFrame) -> DataFrame:
    c = raw.select(F.explode("payload.cards").alias("c")).select("c.*")
    return c.select("name", F.col("manaCost").alias("mana_cost"), F.col("cmc").cast("int").alias("cmc"), "type",
                    F.array_join(F.coalesce("colors", F.array().cast("array<string>")), ", ").alias("colors"),
                    "power", "toughness", "rarity", F.col("setName").alias("set_name"),
                    F.col("imageUrl").alias("image_url"))


def disney_characters(raw: DataFrame) -> DataFrame:
    c = raw.select(F.explode("payload.data").alias("c")).select("c.*")
    empty = F.array().cast("array<string>")
    return c.select("name", F.array_join(F.coalesce("films", empty), ", ").alias("films"),
                    F.array_join(F.coalesce("tvShows", empty), ", ").alias("tv_shows"),
                    F.array_join(F.coalesce("videoGames", empty), ", ").alias("video_games"),
                    F.col("sourceUrl").alias("source_url"), F.col("imageUrl").alias("image_url"))


def best_value_deals(deals: DataFrame, top: int = 5) -> DataFrame:
    """Savings times the rating (text read as a number, 50 when unreadable) over 100."""
    rating = F.coalesce(F.col("steam_rating").try_cast("double"), F.lit(50.0))
    return (deals.where(F.col("savings").isNotNull() & F.col("steam_rating").isNotNull())
            .select("title", "normal_price", "sale_price", "savings", "steam_rating",
                    F.round(F.col("savings").cast("double") * rating / 100, 2).alias("value_score"), "deal_url")
            .orderBy(F.col("value_score").desc(), "title").limit(top))


def cards_by_rarity(cards: DataFrame) -> DataFrame:
    return (cards.groupBy("rarity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("rarity").asc_nulls_last()))


def tv_and_game_characters(chars: DataFrame) -> DataFrame:
    return (chars.where(F.col("tv_shows").isNotNull() & (F.col("tv_shows") != "")
                        & F.col("video_games").isNotNull() & (F.col("video_games") != "")).select("name"))


def card_strength(cards: DataFrame) -> DataFrame:
    """Mean power and toughness over cards where both are all digits."""
    digits = F.col("power").rlike(r"^[0-9]+$") & F.col("toughness").rlike(r"^[0-9]+$")
    return cards.where(digits).agg(F.avg(F.col("power").cast("bigint")).alias("avg_power"),
                                   F.avg(F.col("toughness").cast("bigint")).alias("avg_toughness"))


def deals_by_store(deals: DataFrame) -> DataFrame:
    return (deals.groupBy("store_id").agg(F.count(F.lit(1)).alias("total_deals"))
            .orderBy(F.col("total_deals").desc(), F.col("store_id").asc_nulls_last()))
