"""Reusable operators against brute-force versions on small built rows."""

from __future__ import annotations

import math
import random
import time

import pandas as pd
from pyspark.sql import functions as F

from compare import spark_rows
from sluice.operators import joins, reshape, windows
from sluice.operators.transforms import apply_transform, register_scorer


def _sorted(rows):
    return sorted(rows, key=repr)


def test_contains_join_equals_brute_force(spark):
    rng = random.Random(7)
    words = ["united", "city", "rovers", "ab", "a", "", "fc united", "zz"]
    texts = spark.createDataFrame(
        [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 6)))) for i in range(300)]
        + [(999, None)], "id int, t string")
    pats = spark.createDataFrame([(w,) for w in words], "p string")
    want = [(r.id, w) for r in texts.collect() if r.t is not None for w in words if w in r.t]
    for chars in (4, 1_000_000):
        got = joins.contains_join(texts, "t", pats, "p", chars_at_once=chars).select("id", "p")
        assert _sorted(spark_rows(got)) == _sorted(want)


def test_contains_join_reads_long_texts_once(spark):
    names = ["united", "united fc", "unit (b)", "a.b", "Łódź", "\U0001f3c6 cup", "ted f", "one\\two", "$x\nx"]
    long_text = "x united f " * 100_000 + " ".join(names[1:])  # over 1 MB, made up for this test
    texts = spark.createDataFrame([(1, long_text), (2, "axb"), (3, "one\\two")], "id int, t string")
    names_table = spark.createDataFrame([(w, i) for i, w in enumerate([*names, None, names[0]])], "p string, n int")
    joins.contains_join(texts.limit(2), "t", names_table, "p").count()
    started = time.perf_counter()
    got = joins.contains_join(texts, "t", names_table, "p").select("id", "n").collect()
    assert time.perf_counter() - started < 10  # quadratic time would take minutes
    assert _sorted(map(tuple, got)) == _sorted([(1, n) for n in (*range(len(names)), 10)] + [(3, 7)])


def test_proximity_join_equals_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, rng.uniform(41.0, 41.6), rng.uniform(-88.0, -87.4)) for i in range(200)]
    obs = [(j, rng.uniform(41.0, 41.6), rng.uniform(-88.0, -87.4)) for j in range(60)]
    pts.append((500, 41.3, -87.7))
    pts.append((500, 41.3, -87.7))  # an identical copy keeps its own rows
    pts.append(pts[0])
    obs.append((900, 41.3 + 0.1, -87.7))  # exactly 0.1 away: not a match
    p = spark.createDataFrame(pts, "pid int, latitude double, longitude double")
    o = spark.createDataFrame(obs, "oid int, obs_latitude double, obs_longitude double")
    got = joins.proximity_join(p, o, tol=0.1).select("pid", "oid")
    want = []
    for pid, la, lo in pts:
        hits = [oid for oid, ola, olo in obs if abs(la - ola) < 0.1 and abs(lo - olo) < 0.1]
        want += [(pid, h) for h in hits] or [(pid, None)]
    assert _sorted(spark_rows(got)) == _sorted(want)


def test_nearest_place_equals_brute_force(spark):
    rng = random.Random(5)
    pts = [(i, rng.uniform(41.0, 41.2), rng.uniform(-87.8, -87.6)) for i in range(150)]
    places = [(f"addr{j:02d}", rng.uniform(41.0, 41.2), rng.uniform(-87.8, -87.6)) for j in range(40)]
    pts += [(200, 10.0, 179.999), (201, 89.999, 12.0), (202, -89.9999, 0.0)]  # the 180th meridian and the poles
    places += [("west", 10.0, -179.999), ("north", 89.999, -150.0), ("south", -89.9999, 180.0)]
    pts.append(pts[0])  # an identical copy keeps its own output row
    p = spark.createDataFrame(pts, "point_id int, latitude double, longitude double")
    pl = spark.createDataFrame(places, "address string, place_latitude double, place_longitude double")
    out = joins.nearest_place(p, pl, radius_km=1.5).collect()
    assert len(out) == len(pts)
    got = {r.point_id: r.address for r in out}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
        return 2 * joins.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    for pid, la, lo in pts:
        cands = sorted((hav(la, lo, pla, plo), a) for a, pla, plo in places)
        want = cands[0][1] if cands[0][0] <= 1.5 else None
        assert got[pid] == want, pid


def test_latest_and_ties(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("b", 2, "z"), ("c", None, "n")],
                               "k string, t int, v string")
    # A key whose only order value is NULL has no latest row: its values read NULL.
    assert _sorted(spark_rows(windows.latest(df, ["k"], "t"))) == [("a", 3, "y"), ("b", 2, "z"), ("c", None, None)]
    ties = windows.latest_with_ties(df, ["k"], "t")
    assert _sorted(spark_rows(ties)) == [("a", 3, "y"), ("b", 2, "z"), ("b", 2, "z")]


def test_growth_skips_null_values(spark):
    df = spark.createDataFrame([("x", 1, 100.0), ("x", 2, None), ("x", 3, 110.0), ("x", 4, 0.0), ("x", 5, 5.0)],
                               "k string, t int, v double")
    got = [r.g for r in df.select(windows.growth_pct("v", ["k"], ["t"]).alias("g"), "t").orderBy("t").collect()]
    assert got == [None, None, 10.0, -100.0, None]


def test_equal_buckets_sizes(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, w int")
    got = df.select(windows.equal_buckets(4, [F.col("w").desc(), F.col("id")]).alias("b")).groupBy("b").count()
    assert sorted((r.b, r["count"]) for r in got.collect()) == [(1, 3), (2, 3), (3, 2), (4, 2)]


def test_reshape_operators(spark):
    df = spark.createDataFrame(
        [(1, {"": "5", "76-90": "7", "skip": "0"}, [10, 20, 30], ["a", "b"],
          [("Energy", 5.0), ("Protein", 2.0), ("Energy", 9.0)], "x, y ,z")],
        "id int, m map<string,string>, t array<int>, v array<string>, "
        "n array<struct<name:string, value:double>>, csv string")
    recs = reshape.map_to_records(df, "m", carry=["id"], exclude=["skip"])
    assert _sorted(spark_rows(recs)) == [(1, "76-90", "7"), (1, "unknown_time", "5")]
    zipped = reshape.zip_series(df, ["t", "v"], carry=["id"])
    assert spark_rows(zipped) == [(1, 10, "a"), (1, 20, "b"), (1, 30, None)]
    picked = df.select(reshape.pick(F.col("n"), "name", "Energy", "value").alias("first"),
                       reshape.pick(F.col("n"), "name", "Energy", "value", last=True).alias("last"),
                       reshape.pick(F.col("n"), "name", "Fat", "value").alias("none")).collect()[0]
    assert (picked.first, picked.last, picked.none) == (5.0, 9.0, None)
    names = df.select(reshape.pluck(F.col("n"), "name", sep=", ").alias("s")).collect()[0].s
    assert names == "Energy, Protein, Energy"
    assert [r.csv for r in reshape.unnest(df, "csv", sep=",").collect()] == ["x", "y", "z"]
    one = spark.createDataFrame([('{"a": 1}',), ('[{"a": 2}, {"a": 3}]',)], "j string")
    got = [[x.a for x in r.l] for r in one.select(reshape.one_or_many(F.col("j"), "struct<a:int>").alias("l")).collect()]
    assert got == [[1], [2, 3]]
    wide = spark.createDataFrame([("2025-01-01", 5, None, False)], "date string, kw1 int, kw2 int, isPartial boolean")
    assert spark_rows(reshape.melt(wide, ["date"], ["kw1", "kw2", "isPartial"])) == [("2025-01-01", "kw1", 5)]
    payload = spark.createDataFrame([({"b": [{"c": 4}]},)], "a struct<b:array<struct<c:int>>>")
    assert reshape.conform(payload, {"c": "a.b[0].c", "d": "a.b[3].c"}).collect()[0] == (4, None)


def test_user_scorer_may_skip_rows(spark):
    def double_positive(batch: pd.DataFrame) -> pd.DataFrame:
        kept = batch[batch["x"] > 0].copy()
        kept["y"] = kept["x"] * 2
        return kept[["x", "y"]]

    register_scorer("double_positive", double_positive, "x long, y long")
    df = spark.createDataFrame([(i,) for i in range(-5, 6)], "x long").repartition(3)
    got = sorted(spark_rows(apply_transform(df, "double_positive")))
    assert got == [(i, 2 * i) for i in range(1, 6)]


def exploded_rows(plan) -> int:
    """The most rows that any explode of an executed plan gave."""
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == "Generate" else 0
    return max([own, *(exploded_rows(plan.children().apply(i)) for i in range(plan.children().size()))])


def test_places_are_listed_under_few_cubes(spark):
    rng = random.Random(3)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    points = spark.createDataFrame(spots, "latitude double, longitude double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        near = joins.within_radius(points, points.toDF("lat", "lon"), 50, "latitude", "longitude", "lat", "lon")
        assert len(near.collect()) >= 500
        assert 0 < exploded_rows(near._jdf.queryExecution().executedPlan()) <= 8 * 500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
