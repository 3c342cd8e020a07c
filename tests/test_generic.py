"""Cleaning, aggregation, join and source operators on small built rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from compare import spark_rows
from sluice.operators import aggregates, cleaning, joins, sets
from sluice.sources import payloads


def test_band_examples(spark):
    df = spark.createDataFrame([(10.0, 50), (25.0, 51), (None, None), (9.9, 300)], "t double, aqi int")
    temp = cleaning.band(F.col("t"), [10, 25], ["Cold", "Moderate", "Hot"])
    aqi = cleaning.band(F.col("aqi"), [50, 100, 150, 200, 300],
                        ["Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy",
                         "Very Unhealthy", "Hazardous"], upper_inclusive=True)
    got = [tuple(r) for r in df.select(temp, aqi).collect()]
    assert got == [("Moderate", "Good"), ("Hot", "Moderate"), (None, None), ("Cold", "Very Unhealthy")]


def test_coerce_and_validate_partition_the_input(spark):
    df = spark.createDataFrame([("a", "1.5", "2024-01-02"), ("b", ".", "bad"), (None, "x", None),
                                ("", "0", "2024-02-30"), ("c", None, None)],
                               "id string, v string, d string")
    typed = cleaning.coerce(df, {"v": "double"}, keys=["id"])
    assert sorted((r.id, r.v) for r in typed.collect()) == [("", 0.0), ("a", 1.5), ("b", None), ("c", None)]
    valid, rejects = cleaning.validate(df, ["id", "v"], numeric=["v"], dates={"d": "yyyy-MM-dd"})
    assert valid.count() + rejects.count() == df.count()
    errs = {r.id: r.error for r in rejects.collect()}
    assert errs["b"] == "Invalid numeric value in v"
    assert errs[None] == "Missing required fields: id"
    assert errs[""] == "Missing required fields: id"
    assert errs["c"] == "Missing required fields: v"
    assert [r.id for r in valid.collect()] == ["a"]


def test_classify_resolve_and_stamp(spark):
    rules = [("highlight", ["highlight"]), ("analysis", ["review", "analysis"])]
    df = spark.createDataFrame([("Match PREVIEW", " 978-1 ", None), ("", None, "9781"), (None, "", "")],
                               "t string, a string, b string")
    got = df.select(cleaning.classify(F.col("t"), rules, "unknown", empty="Unknown").alias("c"),
                    cleaning.resolve_key([F.col("a"), F.col("b")]).alias("k")).collect()
    assert [(r.c, r.k) for r in got] == [("analysis", "9781"), ("Unknown", "9781"), ("Unknown", None)]
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    once = cleaning.stamp(df, "feed", at, ["a"]).select("record_id").collect()
    again = cleaning.stamp(df, "feed", at, ["a"]).select("record_id").collect()
    assert once == again and len({r.record_id for r in once}) == 3


def test_recent_spans(spark):
    days = [dt.date(2025, 3, d) for d in range(1, 32)] + [dt.date(2024, 3, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    as_of = dt.date(2025, 3, 31)
    assert cleaning.recent(df, "d", "today", as_of).count() == 1
    assert cleaning.recent(df, "d", "yesterday", as_of).collect()[0].d == dt.date(2025, 3, 30)
    assert cleaning.recent(df, "d", "last_days", as_of, days=7).count() == 7
    assert cleaning.recent(df, "d", "this_month", as_of).count() == 31
    assert cleaning.recent(df, "d", "last_year", as_of).count() == 31


def test_aggregates(spark):
    df = spark.createDataFrame([("e", -1, 2.0), ("e", 0, 10.0), ("e", 1, 6.0), ("e", 3, 4.0),
                                ("e", 7, 3.0), ("f", 1, 1.0)], "k string, o int, v double")
    study = df.groupBy("k").agg(*aggregates.event_study("o", "v")).where("k = 'e'").collect()[0]
    assert (study.avg_before, study.on_day, study.avg_after, study.peak, study.peak_offset) == \
        (2.0, 10.0, 13.0 / 3, 10.0, 0)
    hl = {r.k: (r.half_life, r.retention_7) for r in aggregates.half_life(df, "k", "o", "v").collect()}
    assert hl == {"e": (3, 0.3), "f": (None, None)}
    top = aggregates.collect_ordered(df, ["k"], ["o", "v"], [F.col("v").desc()], 2)
    assert {r.k: [(x.o, x.v) for x in r["items"]] for r in top.collect()} == \
        {"e": [(0, 10.0), (1, 6.0)], "f": [(1, 1.0)]}
    ratio = df.groupBy("k").agg(aggregates.ratio_of_sums("v", "o").alias("r")).collect()
    assert {r.k: r.r for r in ratio} == {"e": 25.0 / 10, "f": 1.0}


def test_nearest_time_join_brute_force(spark):
    base = dt.datetime(2025, 3, 3, 22, 0, tzinfo=dt.timezone.utc)
    left = spark.createDataFrame([("a", base), ("a", base + dt.timedelta(hours=3)), ("b", base)],
                                 "k string, t timestamp")
    right = spark.createDataFrame(
        [("a", base - dt.timedelta(minutes=10), 1), ("a", base + dt.timedelta(minutes=10), 2),
         ("a", base + dt.timedelta(hours=30), 3), ("a", base + dt.timedelta(hours=4), 4)],
        "k string, obs_t timestamp, v int")
    got = joins.nearest_time_join(left, right, ["k"], "t", "obs_t", ["v"])
    vals = sorted((r.k, r.t.hour, r.v) for r in got.collect())
    # 22:00 ties 21:50 and 22:10 -> earlier; 01:00 next day -> 02:00 (3 h later) within the next day.
    assert vals == [("a", 1, 4), ("a", 22, 1), ("b", 22, None)]


def test_membership_semi_and_correlated(spark):
    left = spark.createDataFrame([("x",), (" Y ",), ("z",)], "key string")
    right = spark.createDataFrame([(1, ["x", "X", "y"]), (2, ["y", "y"])], "id int, arr array<string>")
    plain = joins.membership_join(left, "key", right, "arr")
    assert sorted(spark_rows(plain.select("key", "id"))) == [("x", 1)]
    norm = joins.membership_join(left, "key", right, "arr", normalise=True)
    assert sorted(spark_rows(norm.select("key", "id"))) == [(" Y ", 1), (" Y ", 2), ("x", 1)]
    assert sorted(r.key for r in joins.semi(left, left.where("key = 'z'"), ["key"]).collect()) == ["z"]
    counts = joins.correlated_agg(left, left.where("key = 'x'"), ["key"], [F.count(F.lit(1)).alias("n")],
                                  zero_fill=["n"])
    assert sorted(spark_rows(counts)) == [(" Y ", 0), ("x", 1), ("z", 0)]


def test_union_sources_and_spine(spark):
    a = spark.createDataFrame([(1, "p")], "id int, x string")
    b = spark.createDataFrame([(2, 3.5)], "id int, y double")
    u = sets.union_sources({"a": a, "b": b})
    assert sorted(spark_rows(u)) == [(1, "p", "a", None), (2, None, "b", 3.5)]
    assert sorted(spark_rows(sets.key_spine([a, b, a], ["id"]))) == [(1,), (2,)]


def test_payload_readers_and_run_bookkeeping(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landed")
    os.makedirs(folder)
    # Made-up API responses for the test, one per file, one of them cut short.
    docs = [{"events": [{"name": "a", "zip": "20001"}]}, {"events": []}]
    for i, d in enumerate(docs):
        with open(os.path.join(folder, f"page-{i}.json"), "w") as fh:
            json.dump(d, fh, indent=2)
    with open(os.path.join(folder, "page-2.json"), "w") as fh:
        fh.write('{"events": [{"name": "b"')
    got = payloads.read_payloads(spark, folder, "events array<struct<name:string, zip:string>>")
    rows = {os.path.basename(r.source_file): r.payload for r in got.collect()}
    assert rows["page-0.json"].events[0].name == "a" and rows["page-1.json"].events == []
    assert rows["page-2.json"] is None or rows["page-2.json"].events is None
    runs = spark.createDataFrame([("d", 1, True, "old"), ("d", 2, True, "new"), ("d", 3, False, "failed"),
                                  ("e", 1, True, "only")], "dataset string, run_ts int, ok boolean, v string")
    assert sorted(r.v for r in payloads.latest_snapshot(runs).collect()) == ["new", "only"]
    t0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    keys = spark.createDataFrame([("k1",), ("k2",), ("k2",), (None,)], "key string")
    landed = spark.createDataFrame([("k1", t0 - dt.timedelta(days=1)), ("k2", t0 - dt.timedelta(days=9))],
                                   "key string, fetched_at timestamp")
    pending = payloads.pending_keys(keys, landed, "key", "fetched_at", t0, dt.timedelta(days=7))
    assert [r.key for r in pending.collect()] == ["k2"]


def test_number_functions(spark):
    from sluice.functions.numbers import first_number, money, range_midpoint, range_text, safe_ratio

    df = spark.createDataFrame([("$1,234.50", "$50,000 - $70,000", 3, 0), ("n/a", "up to 45k", 1, 4),
                                (None, None, None, None)], "m string, s string, a int, b int")
    got = df.select(money(F.col("m")).alias("m"), range_midpoint(F.col("s")).alias("mid"),
                    first_number(F.col("s")).alias("first"), safe_ratio(F.col("a"), F.col("b"), 2).alias("r"),
                    range_text(F.lit(50000.0), F.lit(None).cast("double")).alias("t")).collect()
    assert [(r.m, r.mid, r.first, r.r) for r in got] == [(1234.5, 60000.0, 50000.0, None),
                                                        (None, 45.0, 45.0, 0.25), (None, None, None, None)]
    assert got[0].t == "$50,000"
