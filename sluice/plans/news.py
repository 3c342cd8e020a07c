"""News: articles from three providers' envelopes, cleaned and scored, and
per-source and per-day sentiment reports.

Each provider nests its article list under its own key; the normaliser
explodes each list, cleans title and description (links and symbols out,
lower case) and scores both with a lexicon polarity in [-1, 1].
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import clean_text
from sluice.operators.sets import union_sources
from sluice.plans.sports import DEFAULT_POLARITY, polarity

# Where each provider keeps its articles and their publication time.
PROVIDERS = {
    "newsdata": ("results", "pubDate"),
    "gnews": ("articles", "publishedAt"),
    "mediastack": ("data", "published_at"),
}


def envelope_schema(provider: str) -> str:
    key, ts = PROVIDERS[provider]
    return f"{key} array<struct<title:string, description:string, {ts}:string>>"


def news_articles(envelopes: dict[str, DataFrame], lexicon: dict[str, float] | None = None) -> DataFrame:
    """Articles of every provider: ``envelopes`` maps provider to a frame whose
    ``payload`` column is parsed with ``envelope_schema(provider)``."""
    lex = lexicon or DEFAULT_POLARITY
    parts = {}
    for provider, raw in envelopes.items():
        key, ts = PROVIDERS[provider]
        a = raw.select(F.explode(F.col(f"payload.{key}")).alias("a"))
        parts[provider] = a.select(
            clean_text(F.col("a.title")).alias("title"),
            clean_text(F.col("a.description")).alias("description"),
            F.try_to_timestamp(F.col(f"a.{ts}")).alias("published_at"))
    articles = union_sources(parts, tag="source")
    return articles.select("source", "title", "description", "published_at",
                           polarity(F.col("title"), lex).alias("title_sentiment"),
                           polarity(F.col("description"), lex).alias("description_sentiment"))


def positive_sources(articles: DataFrame, top: int = 10) -> DataFrame:
    """Sources by mean title sentiment, with mean description sentiment and count."""
    return (articles.groupBy("source")
            .agg(F.avg("title_sentiment").alias("avg_title_sentiment"),
                 F.avg("description_sentiment").alias("avg_description_sentiment"),
                 F.count(F.lit(1)).alias("article_count"))
            .orderBy(F.col("avg_title_sentiment").desc(), "source").limit(top))


def daily_sentiment(articles: DataFrame) -> DataFrame:
    """Mean sentiments and article count per publication day, newest first."""
    return (articles.groupBy(F.to_date("published_at").alias("date"))
            .agg(F.avg("title_sentiment").alias("avg_title_sentiment"),
                 F.avg("description_sentiment").alias("avg_description_sentiment"),
                 F.count(F.lit(1)).alias("article_count"))
            .orderBy(F.col("date").desc_nulls_last()))


def negative_headlines(articles: DataFrame, as_of: dt.datetime, days: int = 7, top: int = 2) -> DataFrame:
    """The most negative titles published in the ``days`` before ``as_of``."""
    return (articles.where((F.col("published_at") >= F.lit(as_of - dt.timedelta(days=days)))
                           & (F.col("published_at") <= F.lit(as_of)))
            .select("title", "title_sentiment", "published_at")
            .orderBy("title_sentiment", "published_at", "title").limit(top))


def sentiment_volatility(articles: DataFrame, top: int = 3) -> DataFrame:
    """Sources with the largest sample deviation of title sentiment."""
    return (articles.groupBy("source")
            .agg(F.stddev_samp("title_sentiment").alias("title_sentiment_stddev"),
                 F.stddev_samp("description_sentiment").alias("desc_sentiment_stddev"))
            .orderBy(F.col("title_sentiment_stddev").desc_nulls_last(), "source").limit(top))


def daily_articles(articles: DataFrame) -> DataFrame:
    """Articles per day and source, newest day first."""
    return (articles.groupBy(F.to_date("published_at").alias("date"), "source")
            .agg(F.count(F.lit(1)).alias("article_count"))
            .orderBy(F.col("date").desc_nulls_last(), F.col("article_count").desc(), "source"))
