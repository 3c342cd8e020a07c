"""Markets: daily stock bars, company news and trending searches, and the
questions that relate them.

Normalisers turn landed payloads (column ``payload``, parsed with the
declared schemas below) into typed tables; reports take an explicit
``as_of`` date instead of the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.cleaning import decode

# Sector of each tracked ticker; other tickers are "Other".
SECTORS = {
    "Technology": ("AAPL", "MSFT", "NVDA", "AMZN", "GOOGL", "META"),
    "Finance": ("JPM", "V", "MA", "BAC", "WFC", "C"),
    "Healthcare": ("UNH", "JNJ", "PFE", "LLY", "MRK", "ABBV"),
    "Food & Beverage": ("PEP", "KO", "MDLZ", "KHC", "TSN", "SJM"),
}
TICKER_SECTOR = {t: s for s, tickers in SECTORS.items() for t in tickers}

STOCK_PAYLOAD = ("ticker string, results array<struct<t:bigint, o:double, h:double, l:double, "
                 "c:double, v:double>>")
NEWS_PAYLOAD = ("array<struct<company:string, ticker:string, title:string, source:string, "
                "publishedAt:string, url:string>>")
TRENDS_PAYLOAD = ("trends array<struct<position:string, query:string, search_volume:string, "
                  "percentage_increase:string, location:string, categories:array<string>, "
                  "start_date:string, end_date:string, time_active_minutes:string, "
                  "keywords:array<string>>>")


def sector(ticker: Column) -> Column:
    return decode(ticker, TICKER_SECTOR, default="Other")


def stocks_daily(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The first bar of each stock payload: OHLCV, range and sector; payloads
    without bars give nothing."""
    bar = F.get(F.col("payload.results"), 0)
    rows = raw.select(F.col("payload.ticker").alias("ticker"), bar.alias("r")).where(F.col("r").isNotNull())
    return rows.select(
        "ticker", F.to_date(F.timestamp_millis(F.col("r.t"))).alias("date"),
        F.col("r.o").alias("open"), F.col("r.h").alias("high"), F.col("r.l").alias("low"),
        F.col("r.c").alias("close"), F.col("r.v").try_cast("bigint").alias("volume"),
        (F.col("r.h") - F.col("r.l")).alias("daily_range"), sector(F.col("ticker")).alias("category"),
        F.lit(loaded_at).alias("timestamp")).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())


def company_news(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """News articles; articles without company, ticker, title or a readable time are dropped."""
    items = raw.select(F.explode("payload").alias("a"))
    published = F.try_to_timestamp(F.col("a.publishedAt"))
    return (items.select(F.col("a.company").alias("company"), F.col("a.ticker").alias("ticker"),
                         F.col("a.title").alias("title"), F.col("a.source").alias("source"),
                         published.alias("published_at"), F.col("a.url").alias("url"),
                         sector(F.col("a.ticker")).alias("category"), F.lit(loaded_at).alias("timestamp"))
            .dropna(subset=["company", "ticker", "title", "published_at"]))


def google_trends(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Trending searches with lenient numbers; missing lists become empty lists."""
    t = raw.select(F.explode("payload.trends").alias("t"))
    empty = F.array().cast("array<string>")
    return t.select(
        F.col("t.position").try_cast("bigint").alias("position"), F.col("t.query").alias("query"),
        F.col("t.search_volume").try_cast("double").alias("search_volume"),
        F.col("t.percentage_increase").try_cast("bigint").alias("percentage_increase"),
        F.col("t.location").alias("location"),
        F.coalesce(F.col("t.categories"), empty).alias("categories"),
        F.try_to_timestamp(F.col("t.start_date")).alias("start_date"),
        F.try_to_timestamp(F.col("t.end_date")).alias("end_date"),
        F.col("t.time_active_minutes").try_cast("double").alias("time_active_minutes"),
        F.coalesce(F.col("t.keywords"), empty).alias("keywords"), F.lit(loaded_at).alias("timestamp"))


def _pct(open_: Column, close: Column) -> Column:
    return F.try_divide((close - open_) * 100.0, open_)


def shortest_trend(trends: DataFrame, as_of: dt.date) -> DataFrame:
    """The trend started on ``as_of`` that was active for the fewest minutes."""
    return (trends.where((F.to_date("start_date") == F.lit(as_of)) & F.col("time_active_minutes").isNotNull())
            .select("query", "categories", "time_active_minutes", "search_volume", "start_date", "end_date")
            .orderBy("time_active_minutes", "query").limit(1))


def top_source_by_category(news: DataFrame) -> DataFrame:
    """The source with most articles in each category (ties by source name)."""
    counts = news.groupBy("category", "source").agg(F.count(F.lit(1)).alias("article_count"))
    rn = F.row_number().over(Window.partitionBy("category").orderBy(F.col("article_count").desc(), "source"))
    return counts.withColumn("rn", rn).where("rn = 1").drop("rn")


def coverage_vs_volatility(news: DataFrame, stocks: DataFrame, as_of: dt.date, top: int = 10) -> DataFrame:
    """Companies with most articles on the day before ``as_of``, with that day's
    range, volume and percent change."""
    day = as_of - dt.timedelta(days=1)
    counts = (news.where(F.to_date("published_at") == F.lit(day))
              .groupBy("ticker", "company").agg(F.count(F.lit(1)).alias("article_count")))
    bars = stocks.where(F.col("date") == F.lit(day)).select("ticker", "daily_range", "volume", "open", "close")
    return (counts.join(bars, "ticker")
            .select("company", "article_count", "daily_range", "volume",
                    F.round(_pct(F.col("open"), F.col("close")), 2).alias("percent_change"))
            .orderBy(F.col("article_count").desc(), "company").limit(top))


def rank_mismatch(news: DataFrame, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Per sector on the day before ``as_of``: rank by article count against rank
    by mean percent change, and their absolute gap.  Ranks run over one row per
    sector."""
    day = as_of - dt.timedelta(days=1)
    n = (news.where(F.to_date("published_at") == F.lit(day)).groupBy("category")
         .agg(F.count(F.lit(1)).alias("num_articles"))
         .withColumn("news_rank", F.rank().over(Window.orderBy(F.col("num_articles").desc()))))
    s = (stocks.where(F.col("date") == F.lit(day)).groupBy("category")
         .agg(F.avg(F.try_divide(F.col("close") - F.col("open"), F.col("open"))).alias("m"))
         .withColumn("perf_rank", F.rank().over(Window.orderBy(F.col("m").desc())))
         .withColumn("avg_percent_change", F.round(F.col("m") * 100, 2)).drop("m"))
    return (s.join(n, "category")
            .select("category", "avg_percent_change", "perf_rank", "num_articles", "news_rank",
                    F.abs(F.col("perf_rank") - F.col("news_rank")).alias("rank_mismatch"))
            .orderBy(F.col("rank_mismatch").desc(), F.col("num_articles").desc(), "category"))


def trends_to_stocks(trends: DataFrame, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Trends started on ``as_of`` matched, by category (trimmed, case-insensitive),
    to the previous day's stocks, largest moves first."""
    t = (trends.where(F.to_date("start_date") == F.lit(as_of))
         .select("query", F.explode(F.array_distinct(F.transform("categories", lambda c: F.lower(F.trim(c)))))
                 .alias("cat")))
    s = (stocks.where(F.col("date") == F.lit(as_of - dt.timedelta(days=1)))
         .select("ticker", "category", "open", "close", F.lower("category").alias("cat")))
    move = _pct(F.col("open"), F.col("close"))
    return (t.join(s, "cat")
            .select("query", "ticker", F.col("category").alias("stock_category"),
                    F.round(move, 2).alias("percent_change"), F.abs(move).alias("abs_move"))
            .orderBy(F.col("abs_move").desc(), "query", "ticker").drop("abs_move"))
