"""Purpose-defined reports against pandas brute force over the same tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from sluice.plans import book_reports, books, sports, sports_reports


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) < 1e-9


@pytest.fixture(scope="module")
def book_frames(spark, odd):
    t = books.BookTables(spark, odd)
    return t.bestsellers.toPandas(), t.volumes.toPandas(), t.editions.toPandas()


def _per_isbn(best, vols, eds):
    b = best.groupby("isbn13").agg(peak=("weeks_on_list", "max"), first=("bestseller_date", "min")).reset_index()
    # Missing ingest dates sort first, as NULLs do in Spark's ordering.
    low = pd.Timestamp("1900-01-01").date()
    v = (vols.assign(rc=vols["ratings_count"].fillna(-1), ar=vols["average_rating"].fillna(-1.0),
                     d=vols["ingest_date"].fillna(low))
         .sort_values(["d", "rc", "ar"]).groupby("isbn13").tail(1))
    e = eds.assign(d=eds["ingest_date"].fillna(low)).sort_values("d").groupby("isbn13").tail(1)
    m = b.merge(v[["isbn13", "average_rating", "page_count", "categories"]], on="isbn13", how="left") \
         .merge(e[["isbn13", "number_of_pages"]], on="isbn13", how="left")

    def pages(r):
        for x in (r["page_count"], r["number_of_pages"]):
            if pd.notna(x) and x != 0:
                return x
        return None

    m["pages"] = m.apply(pages, axis=1)
    return m


def test_length_vs_success_brute_force(spark, odd, book_frames):
    m = _per_isbn(*book_frames)
    m["band"] = m["pages"].map(lambda p: None if p is None or pd.isna(p) else int(p // 100) * 100)
    got = {r.band_start: r for r in book_reports.length_vs_success(spark, odd).collect()}
    groups = m.groupby(m["band"].astype("object").where(m["band"].notna(), None), dropna=False)
    assert len(got) == groups.ngroups
    for band, g in groups:
        key = None if band is None or (isinstance(band, float) and math.isnan(band)) else int(band)
        r = got[key]
        assert r.book_count == len(g)
        assert _close(r.avg_peak_weeks_on_list, g["peak"].mean())
        rated = g["average_rating"].dropna()
        assert r.rated_books == len(rated)
        assert _close(r.avg_rating, rated.mean() if len(rated) else None)


def test_newcomers_vs_veterans_brute_force(spark, odd, book_frames):
    m = _per_isbn(*book_frames)
    m = m[m["categories"].notna()]
    rows = [(c, r.isbn13, r.first, r.peak, r.average_rating)
            for r in m.itertuples() for c in dict.fromkeys(r.categories)]
    df = pd.DataFrame(rows, columns=["category", "isbn13", "first", "peak", "rating"])
    got = {r.category: r for r in book_reports.newcomers_vs_veterans(spark, odd).collect()}
    assert set(got) == set(df["category"])
    for cat, g in df.groupby("category"):
        g = g.sort_values(["first", "isbn13"], ascending=[False, True], na_position="last")
        new, old = g.head(3), g.iloc[3:]
        r = got[cat]
        assert (r.newcomer_count, r.veteran_count) == (len(new), len(old))
        assert _close(r.newcomer_avg_weeks, new["peak"].mean() if new["peak"].notna().any() else None)
        assert _close(r.veteran_avg_weeks, old["peak"].mean() if old["peak"].notna().any() else None)
        assert _close(r.veteran_avg_rating, old["rating"].mean() if old["rating"].notna().any() else None)


def test_audience_sentiment_counts_brute_force(spark, sf001):
    t = sports.SportsTables(spark, sf001)
    ev = t.events.select("event_id", "event_date").toPandas()
    links = t.videos.selectExpr("video_id", "explode(related_event_ids) as event_id").toPandas()
    com = t.comments.selectExpr("video_id", "to_date(published_at) as day", "sentiment_score").toPandas()
    j = com.merge(links, on="video_id").merge(ev, on="event_id")
    j["off"] = (pd.to_datetime(j["day"]) - pd.to_datetime(j["event_date"])).dt.days
    j = j[(j["off"] >= 0) & (j["off"] <= 14)]
    want = j.groupby("event_id").agg(n=("sentiment_score", "size"), mean=("sentiment_score", "mean"))
    want = want[want["n"] >= 100]
    got = {r.event_id: r for r in sports_reports.audience_sentiment(spark, sf001).collect()}
    assert set(got) == set(want.index)
    for eid, w in want.iterrows():
        assert got[eid].comment_count == w["n"] and _close(got[eid].avg_sentiment, w["mean"])
        assert _close(got[eid].emotion_index, math.log10(w["n"] + 1) * (w["mean"] + 1))


def test_publication_dates_in_every_form(spark):
    texts = ["2022-05-01", "Jan 01, 2015", "March 2021", "2019", "2018-07", " 2001 ", "soon", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [str(r[0]) for r in df.select(book_reports.publication_date(df.t)).collect()]
    assert got == ["2022-05-01", "2015-01-01", "2021-03-01", "2019-01-01", "2018-07-01", "2001-01-01",
                   "None", "None", "None"]


def test_audit_counts_rows_that_leave_nothing(spark):
    raw = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "request_id string")
    out = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1)], "request_id string, n int")
    row = sports.audit("trends", out, ("request_id", "n", "day"), raw, "request_id").first()
    assert (row.input_rows, row.skipped_rows, row.output_rows, row.missing_columns) == (5, 2, 4, ["day"])
