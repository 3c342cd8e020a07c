"""Labour: monthly price index, employment by industry and the unemployment
rate from one statistics API, joined on year and period.

The unemployment feed carries three series; only the rate series is the
unemployment rate, so the other two are kept out of that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.cleaning import decode

SERIES_PAYLOAD = ("Results struct<series:array<struct<seriesID:string, data:array<struct<year:string, "
                  "period:string, periodName:string, value:string>>>>>")
# Series id -> label of the employment and unemployment series.
EMPLOYMENT_SERIES = {"CES3000000001": "Total Nonfarm Employment", "CES3000000006": "Manufacturing Employment",
                     "CES3000000007": "Leisure and Hospitality Employment"}
UNEMPLOYMENT_SERIES = {"LASST240000000000003": "Unemployment Rate", "LASST240000000000004": "Labor Force",
                       "LASST240000000000005": "Employment"}


def labour_series(raw: DataFrame, labels: dict[str, str] | None = None, value: str = "value") -> DataFrame:
    """One row per series observation: series id, its label (``Unknown`` when
    unlisted), year, period (M01..M12), month name and the value."""
    s = raw.select(F.explode("payload.Results.series").alias("s"))
    o = s.select(F.col("s.seriesID").alias("series_id"), F.explode("s.data").alias("d"))
    out = o.select("series_id", F.col("d.year").try_cast("bigint").alias("year"), F.col("d.period").alias("period"),
                   F.col("d.periodName").alias("month"), F.col("d.value").try_cast("double").alias(value))
    if labels is not None:
        out = out.withColumn("label", decode(F.col("series_id"), labels, default="Unknown"))
    return out


def macro_panel(cpi: DataFrame, employment: DataFrame, unemployment: DataFrame, top: int = 200) -> DataFrame:
    """Price index, employment by industry and the unemployment rate per month,
    newest first.  Every side has one row per month (per industry), so the
    joins do not multiply rows."""
    c = cpi.select("year", "period", "month", F.col("value").alias("cpi_value"))
    e = employment.select("year", "period", F.col("label").alias("industry"), F.col("value").alias("employment_level"))
    u = (unemployment.where(F.col("label") == "Unemployment Rate")
         .select("year", "period", F.col("value").alias("unemployment_rate")))
    return (c.join(e, ["year", "period"]).join(u, ["year", "period"])
            .select("year", "period", "month", "cpi_value", "industry", "employment_level", "unemployment_rate")
            .orderBy(F.col("year").desc(), F.col("period").desc(), "industry").limit(top))
