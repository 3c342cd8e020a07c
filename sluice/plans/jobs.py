"""Jobs: postings from three boards conformed onto one schema, and the
hiring and salary questions on them.

Each board's payload (a list of postings, column ``payload``) is mapped onto
the standard columns by declared paths; salary text keeps the board's own
form, and one board's numeric minimum and maximum become ``$lo - $hi`` text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.reshape import conform
from sluice.operators.sets import union_sources
from sluice.operators.windows import top_n_per_group

JOB_COLUMNS = ("job_title", "job_description", "job_url", "posted_date", "job_category", "job_type",
               "company_name", "salary")

BOARD_PAYLOADS = {
    "adzuna": ("array<struct<title:string, description:string, redirect_url:string, created:string, "
               "category:struct<label:string>, contract_time:string, company:struct<display_name:string>, "
               "salary_min:double, salary_max:double>>"),
    "jooble": ("array<struct<title:string, snippet:string, link:string, updated:string, type:string, "
               "company:string, salary:string>>"),
    "muse": ("array<struct<name:string, contents:string, refs:struct<landing_page:string>, "
             "publication_date:string, categories:array<struct<name:string>>, company:struct<name:string>>>"),
}

# Payload path of each standard column, per board (NULL where a board has none).
BOARD_PATHS = {
    "adzuna": {"job_title": "j.title", "job_description": "j.description", "job_url": "j.redirect_url",
               "posted_date": "j.created", "job_category": "j.category.label", "job_type": "j.contract_time",
               "company_name": "j.company.display_name"},
    "jooble": {"job_title": "j.title", "job_description": "j.snippet", "job_url": "j.link",
               "posted_date": "j.updated", "job_category": "j.type", "job_type": "j.type",
               "company_name": "j.company", "salary": "j.salary"},
    "muse": {"job_title": "j.name", "job_description": "j.contents", "job_url": "j.refs.landing_page",
             "posted_date": "j.publication_date", "job_category": "j.categories[0].name",
             "company_name": "j.company.name"},
}


def salary_range_text(lo: Column, hi: Column) -> Column:
    """``$lo - $hi``; one side alone when the other is missing; NULL when both are."""
    a = F.concat(F.lit("$"), lo.cast("string"))
    b = F.concat(F.lit("$"), hi.cast("string"))
    return (F.when(lo.isNotNull() & hi.isNotNull(), F.concat(a, F.lit(" - "), b))
            .when(lo.isNotNull(), a).when(hi.isNotNull(), b))


def job_postings(payloads: dict[str, DataFrame]) -> DataFrame:
    """All boards' postings on the standard columns, tagged with their ``source``."""
    parts = {}
    for board, raw in payloads.items():
        rows = raw.select(F.explode("payload").alias("j"))
        mapping: dict = {c: BOARD_PATHS[board].get(c, F.lit(None).cast("string")) for c in JOB_COLUMNS}
        if board == "adzuna":
            mapping["salary"] = salary_range_text(F.col("j.salary_min"), F.col("j.salary_max"))
        parts[board] = conform(rows, mapping)
    return union_sources(parts, tag="source").select("source", *JOB_COLUMNS)


def _no_dollar(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"\$", "")


def _num(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("double")


def monthly_postings(jobs: DataFrame) -> DataFrame:
    """Postings and mean salary midpoint by company, source, month and category."""
    s = _no_dollar("salary")
    mid = (_num(s, r"^([0-9.]+)") + _num(s, r"- ([0-9.]+)$")) / 2
    return (jobs.where(F.col("posted_date").isNotNull())
            .groupBy("company_name", "source", F.substring("posted_date", 1, 7).alias("month"), "job_category")
            .agg(F.count(F.lit(1)).alias("job_count"), F.avg(mid).alias("avg_salary")))


def top_hirers(jobs: DataFrame, as_of: dt.date, top: int = 10) -> DataFrame:
    """The ``top`` company and source pairs by postings per category in ``as_of``'s month."""
    month = as_of.strftime("%Y-%m")
    counts = (jobs.where(F.substring("posted_date", 1, 7) == month)
              .groupBy("job_category", "company_name", "source")
              .agg(F.count(F.lit(1)).alias("total_postings"))
              .withColumn("month", F.lit(month)))
    return top_n_per_group(counts, ["job_category"],
                           [F.col("total_postings").desc(), F.col("company_name"), F.col("source")], top)


def weekly_companies(jobs: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Postings per company dated in the ``days`` before ``as_of`` (or later)."""
    posted = F.try_to_date(F.substring("posted_date", 1, 10), "yyyy-MM-dd")
    return (jobs.where(posted >= F.lit(as_of - dt.timedelta(days=days)))
            .groupBy("company_name").agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.col("job_count").desc(), "company_name"))


def source_volume(jobs: DataFrame, as_of: dt.date) -> DataFrame:
    """Postings per source in ``as_of``'s month."""
    month = as_of.strftime("%Y-%m")
    return (jobs.where(F.substring("posted_date", 1, 7) == month)
            .groupBy("source", F.lit(month).alias("month")).agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.col("job_count").desc(), "source"))


def salary_distribution(jobs: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of the first salary number by category and type."""
    first = _num(_no_dollar("salary"), r"([0-9.]+)")
    return (jobs.where(F.col("job_category").isNotNull() & F.col("job_type").isNotNull() & first.isNotNull())
            .groupBy("job_category", "job_type")
            .agg(F.min(first).alias("min_salary"), F.max(first).alias("max_salary"),
                 F.avg(first).alias("avg_salary")))
