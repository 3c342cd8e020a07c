"""Finance: daily stock bars, coin prices and monthly CPI, compared by month.

Series meet on (year, month).  CPI has one value per month, so joining a
daily series to it never multiplies rows; the two daily series are averaged
per month on each side before they meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.cleaning import coerce

STOCK_PAYLOAD = "array<struct<Date:string, Open:string, High:string, Low:string, Close:string, Volume:string>>"
CRYPTO_PAYLOAD = "array<struct<crypto_id:string, timestamp:bigint, price_usd:string>>"
CPI_PAYLOAD = "observations array<struct<date:string, value:string>>"


def stock_prices(raw: DataFrame, ticker: str) -> DataFrame:
    """Daily OHLCV rows for one ticker; unreadable numbers become NULL."""
    r = raw.select(F.explode("payload").alias("r")).select("r.*")
    typed = r.select(F.lit(ticker).alias("ticker"), F.try_to_date(F.col("Date"), "yyyy-MM-dd").alias("date"),
                     *[F.col(c).alias(c.lower()) for c in ("Open", "High", "Low", "Close", "Volume")])
    return coerce(typed, {c: "double" for c in ("open", "high", "low", "close", "volume")}, keys=["date"])


def crypto_prices(raw: DataFrame, default_id: str = "bitcoin") -> DataFrame:
    """Coin prices from epoch-millisecond points; a missing coin id is ``default_id``."""
    r = raw.select(F.explode("payload").alias("r")).select("r.*")
    return r.select(F.coalesce(F.col("crypto_id"), F.lit(default_id)).alias("crypto_id"),
                    F.timestamp_millis(F.col("timestamp")).alias("timestamp"),
                    F.col("price_usd").try_cast("double").alias("price_usd"))


def macro_indicators(raw: DataFrame, series_id: str, as_of: dt.date, days: int = 365) -> DataFrame:
    """CPI observations of the ``days`` before ``as_of``; the ``.`` placeholder is dropped."""
    o = raw.select(F.explode("payload.observations").alias("o")).select("o.*")
    return (o.where(F.col("value") != ".")
            .select(F.lit(series_id).alias("series_id"), F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
                    F.col("value").try_cast("double").alias("value"))
            .where(F.col("date") >= F.lit(as_of - dt.timedelta(days=days))))


def _ym(c: Column) -> list[Column]:
    return [F.year(c).alias("y"), F.month(c).alias("m")]


def stock_vs_cpi(stocks: DataFrame, cpi: DataFrame, ticker: str) -> DataFrame:
    """Each day's close beside that month's CPI."""
    s = stocks.where(F.col("ticker") == ticker).select("date", F.col("close").alias("close"), *_ym(F.col("date")))
    m = cpi.select(F.col("date").alias("cpi_date"), F.col("value").alias("cpi_value"), *_ym(F.col("date")))
    return s.join(m, ["y", "m"]).select("date", "close", "cpi_date", "cpi_value").orderBy("date", "cpi_date")


def daily_change(stocks: DataFrame, ticker: str) -> DataFrame:
    return (stocks.where(F.col("ticker") == ticker)
            .select("date", "open", "close", F.round(F.col("close") - F.col("open"), 2).alias("daily_change"))
            .orderBy("date"))


def crypto_vs_cpi(crypto: DataFrame, cpi: DataFrame, coin: str) -> DataFrame:
    c = crypto.where(F.col("crypto_id") == coin).select(F.to_date("timestamp").alias("date"), "price_usd",
                                                        *_ym(F.col("timestamp")))
    m = cpi.select(F.col("date").alias("cpi_date"), F.col("value").alias("cpi_value"), *_ym(F.col("date")))
    return c.join(m, ["y", "m"]).select("date", "price_usd", "cpi_date", "cpi_value").orderBy("date", "cpi_date")


def highest_close(stocks: DataFrame, ticker: str) -> DataFrame:
    return (stocks.where(F.col("ticker") == ticker).select("date", "close")
            .orderBy(F.col("close").desc_nulls_last(), "date").limit(1))


def monthly_stock_vs_crypto(stocks: DataFrame, crypto: DataFrame, ticker: str, coin: str) -> DataFrame:
    """Monthly mean close and mean coin price, for months present in both."""
    s = (stocks.where(F.col("ticker") == ticker).groupBy(*_ym(F.col("date")))
         .agg(F.round(F.avg("close"), 2).alias("avg_stock_close")))
    c = (crypto.where(F.col("crypto_id") == coin).groupBy(*_ym(F.col("timestamp")))
         .agg(F.round(F.avg("price_usd"), 2).alias("avg_crypto_price")))
    return (s.join(c, ["y", "m"]).select(F.col("y").alias("year"), F.col("m").alias("month"),
                                         "avg_stock_close", "avg_crypto_price").orderBy("year", "month"))
