"""Joins Spark has no single operator for: substring, proximity and window joins.

Each is rewritten into an equi-join on a derived key so that Spark can use a
hash or sort-merge join.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(df: DataFrame) -> Column:
    """A 96-bit content key of each row (two independent hashes of all columns).

    Unlike a generated id, it is the same when a lost partition is recomputed
    in another order; identical rows share it, which the joins below allow for.
    """
    cols = [F.col(c) for c in df.columns]
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def any_of(words: Sequence[str]) -> str:
    """A regular expression for the longest of ``words`` (sorted, distinct)
    that starts at a place.

    Shared beginnings are written once, so a match walks down one branch per
    character instead of trying every word.
    """
    shared = os.path.commonprefix([words[0], words[-1]])
    tails = [word[len(shared):] for word in words]
    branches = [any_of(list(group)) for _, group in groupby(filter(None, tails), key=lambda tail: tail[0])]
    if not branches:
        return re.escape(shared)
    return f"{re.escape(shared)}(?:{'|'.join(branches)}){'' if tails[0] else '?'}"


def contains_join(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str,
                  chars_at_once: int = 1_000_000) -> DataFrame:
    """Pairs where ``patterns[pattern_col]`` occurs as a substring of ``texts[text_col]``.

    Both columns are compared exactly as given (lower-case them first for a
    case-insensitive match).  All patterns become one expression that is
    looked for at every character, so a text is read once for all of them and
    the time grows with its length alone.  The longest pattern at a place is
    found; those it begins with follow from an equi-join on its beginnings.

    The distinct patterns are read when the join is built: they are names or
    phrases that fit in the driver's memory.  Every further ``chars_at_once``
    characters of them cost another reading of the texts.
    """
    words = sorted(row[0] for row in patterns.select(pattern_col).distinct().collect() if row[0])
    placed = zip(words, accumulate(map(len, words)))
    parts = [[word for word, _ in part] for _, part in groupby(placed, key=lambda one: one[1] // chars_at_once)]
    text, sizes = F.col(text_col), F.array(*map(F.lit, sorted({0, *map(len, words)})))
    longest = F.array_distinct(F.flatten(F.array(
        F.array(F.lit("")), *(F.regexp_extract_all(text, F.lit(f"(?=({any_of(part)}))"), 1) for part in parts))))
    beginnings = F.flatten(F.transform(longest, lambda match: F.transform(
        F.filter(sizes, lambda size: size <= F.length(match)), lambda size: F.substring(match, F.lit(1), size))))
    found = texts.where(text.isNotNull()).withColumn(pattern_col, F.explode(F.array_distinct(beginnings)))
    return found.join(patterns, pattern_col).select(*texts.columns, *patterns.columns)


def explode_window(df: DataFrame, day_col: str, lo: int, hi: int,
                   out_day: str = "match_day", out_offset: str = "day_offset") -> DataFrame:
    """Repeat each row once per day in ``[day + lo, day + hi]``.

    Turns "value dated within N days of the event" into an equi-join on the
    date, so a busy key meets only the rows of the few days around each event.
    """
    return (df.withColumn(out_offset, F.explode(F.sequence(F.lit(lo), F.lit(hi))))
            .withColumn(out_day, F.date_add(F.col(day_col), F.col(out_offset))))


def proximity_join(points: DataFrame, observations: DataFrame, tol: float = 0.1,
                   lat: str = "latitude", lon: str = "longitude",
                   obs_lat: str = "obs_latitude", obs_lon: str = "obs_longitude",
                   lon_tol: float | None = None) -> DataFrame:
    """Left join of points to observations whose latitude differs by less than
    ``tol`` and longitude by less than ``lon_tol`` (default ``tol``): a box, not
    a radius.

    Every observation is listed under its own cell of a ``tol`` by ``lon_tol``
    grid and the eight around it, so a point looks in one cell only, and the
    points are joined once, without being copied.  Points without a match keep
    NULL observation columns.
    """
    lon_tol = tol if lon_tol is None else lon_tol
    around = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                       for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    listed = (observations.withColumn("__o", F.explode(around))
              .withColumn("__oy", F.floor(F.col(obs_lat) / tol) + F.col("__o.dy"))
              .withColumn("__ox", F.floor(F.col(obs_lon) / lon_tol) + F.col("__o.dx")).drop("__o"))
    near = ((F.floor(F.col(lat) / tol) == F.col("__oy")) & (F.floor(F.col(lon) / lon_tol) == F.col("__ox"))
            & (F.abs(F.col(lat) - F.col(obs_lat)) < tol) & (F.abs(F.col(lon) - F.col(obs_lon)) < lon_tol))
    return points.join(listed, near, "left").drop("__oy", "__ox")


EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 earth_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres on a sphere of radius ``earth_km``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * earth_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def sphere_cell(lat: Column, lon: Column, cell: float, moved: float = 0.0) -> list[Column]:
    """The cube of width ``cell`` in which a place on the unit sphere lies, along
    three axes, once it is ``moved`` by that many cubes along each."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.floor(axis / cell + moved) for axis in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def within_radius(points: DataFrame, places: DataFrame, radius_km: float, lat: str, lon: str,
                  place_lat: str, place_lon: str, earth_km: float = EARTH_RADIUS_KM, by: Sequence[str] = ()) -> DataFrame:
    """Every point with every place at most ``radius_km`` away, and ``distance_km``.
    Columns named in ``by`` must be equal as well.

    Points and places lie on the unit sphere, which works at every latitude
    and across the 180th meridian, in cubes twice as wide as the radius.
    Places, the smaller side, are listed under the cubes that their radius
    touches, two along each axis, and a point looks in its own cube only.
    Coordinates that are NULL or no place on earth match nothing.
    """
    cell = 4 * math.sin(min(radius_km / earth_km, math.pi) / 2) * (1 + 1e-9)
    axes = ["__x", "__y", "__z"]
    on_earth = lambda y, x: F.col(y).between(-90, 90) & F.col(x).between(-180, 180)
    located = points.where(on_earth(lat, lon)).select(
        "*", *(c.alias(a) for a, c in zip(axes, sphere_cell(F.col(lat), F.col(lon), cell))))
    lowest, highest = (sphere_cell(F.col(place_lat), F.col(place_lon), cell, moved) for moved in (-0.5, 0.5))
    listed = places.where(on_earth(place_lat, place_lon))
    for axis, low, high in zip(axes, lowest, highest):
        listed = listed.withColumn(axis, F.explode(F.sequence(low, high)))
    distance = haversine_km(F.col(lat), F.col(lon), F.col(place_lat), F.col(place_lon), earth_km)
    return (located.join(listed, [*axes, *by]).withColumn("distance_km", distance)
            .where(F.col("distance_km") <= radius_km).drop(*axes))


def nearest_reading(events: DataFrame, key: str, at: str, readings: DataFrame, values: Sequence[str], radius_km: float,
                    site: str = "site_id", time: str = "time", lat: str = "latitude", lon: str = "longitude",
                    earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Per ``key``, the reading nearest in space and then in time: ``reading_time``
    and ``values``, NULL without one.

    A row of ``readings`` holds parallel lists: ``time`` (``yyyy-MM-ddTHH:mm``,
    UTC) and one list for each of ``values``; a missing list or element is
    NULL.  Readings count within ``radius_km`` on the UTC date of ``at`` or the
    next; ties go to the earlier one, then to the smaller ``site``.

    Events meet the distinct coordinates of sites first, and then only the
    days of those sites that they need.  The lists stay whole: each candidate
    day gives its best hour before anything is shuffled again.
    """
    hours = F.filter(F.transform(time, lambda text, i: F.struct(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")).alias("at"), i.alias("i"))), lambda hour: hour["at"].isNotNull())
    days = (readings.select(site, F.col(lat).alias("__lat"), F.col(lon).alias("__lon"), *values, hours.alias("__hours"))
            .withColumn("__day", F.explode(F.array_distinct(F.transform("__hours", lambda hour: F.to_date(hour["at"]))))))
    sites = readings.select(F.col(lat).alias("__lat"), F.col(lon).alias("__lon")).distinct()
    near = within_radius(events.select(key, at, lat, lon), sites, radius_km, lat, lon, "__lat", "__lon", earth_km)
    day = F.to_date(at)
    candidates = (near.withColumn("__day", F.explode(F.array(day, F.date_add(day, 1))))
                  .join(days, ["__lat", "__lon", "__day"]))
    gap = lambda hour: F.abs(F.unix_micros(hour["at"]) - F.unix_micros(at))
    best = F.array_min(F.transform(F.filter("__hours", lambda hour: F.to_date(hour["at"]) == F.col("__day")),
                                   lambda hour: F.struct(gap(hour).alias("gap"), hour["at"].alias("at"), hour["i"].alias("i"))))
    chosen = candidates.withColumn("__hour", best).groupBy(key).agg(F.min(F.struct(
        "distance_km", "__hour.gap", F.col("__hour.at").alias("reading_time"), site,
        *(F.get(value, F.col("__hour.i")).alias(value) for value in values))).alias("__best"))
    return (events.join(chosen, key, "left")
            .select(*events.columns, *(F.col("__best")[name].alias(name) for name in ("reading_time", *values))))


def nearest_place(points: DataFrame, places: DataFrame, radius_km: float,
                  lat: str = "latitude", lon: str = "longitude",
                  place_lat: str = "place_latitude", place_lon: str = "place_longitude",
                  place_cols: Sequence[str] = ("address",), earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Each point with its nearest place within ``radius_km`` (NULL columns if none)
    and the distance; ties go to the smaller place columns.

    The nearest of a point's candidates is a grouped ``min`` that combines
    before the shuffle.
    """
    keyed = points.withColumn("__key", row_key(points))
    near = within_radius(keyed.select("__key", lat, lon).distinct(), places.select(place_lat, place_lon, *place_cols),
                         radius_km, lat, lon, place_lat, place_lon, earth_km)
    best = near.groupBy("__key").agg(F.min(F.struct("distance_km", *place_cols)).alias("__best"))
    return (keyed.join(best, "__key", "left")
            .select(*points.columns, F.col("__best.distance_km").alias("distance_km"),
                    *[F.col("__best").getField(c).alias(c) for c in place_cols]))


def nearest_time_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_ts: str,
                      right_ts: str, right_cols: Sequence[str]) -> DataFrame:
    """For each left row, the right row with equal ``by`` keys nearest in time,
    in either direction, among right rows on the left row's UTC date or the
    next day; the earlier right row wins a tie.  Left rows without a candidate
    keep NULL right columns.

    The candidate pairs are limited to one key and two days, and the choice is
    a grouped ``min`` over (gap, time, columns), which combines map-side.
    """
    # Identical left rows share a key and get the same nearest match.
    lrow = left.withColumn("__lid", row_key(left))
    days = lrow.withColumn("__day", F.explode(F.array(F.to_date(left_ts),
                                                      F.date_add(F.to_date(left_ts), 1))))
    r = right.select(*by, F.col(right_ts).alias("__rt"), *right_cols).withColumn("__day", F.to_date("__rt"))
    pairs = days.select("__lid", *by, "__day", F.col(left_ts).alias("__lt")).join(r, [*by, "__day"])
    gap = F.abs(F.unix_micros("__rt") - F.unix_micros("__lt"))
    best = pairs.groupBy("__lid").agg(
        F.min(F.struct(gap.alias("gap"), F.col("__rt").alias(right_ts + "_match"),
                       *[F.col(c) for c in right_cols])).alias("__b"))
    out = lrow.join(best, "__lid", "left")
    return out.select(*left.columns, F.col("__b").getField(right_ts + "_match").alias(right_ts + "_match"),
                      *[F.col("__b").getField(c).alias(c) for c in right_cols])


def membership_join(left: DataFrame, key: str, right: DataFrame, arr: str,
                    normalise: bool = False, how: str = "inner") -> DataFrame:
    """Rows where ``left[key]`` is an element of ``right[arr]``; a repeated
    element matches once.  With ``normalise`` both sides are trimmed and
    lower-cased.  Exploding the distinct elements turns it into an equi-join."""
    def norm(c: Column) -> Column:
        return F.lower(F.trim(c)) if normalise else c

    exploded = right.withColumn("__k", F.explode(F.array_distinct(F.transform(arr, norm))))
    keyed = left.withColumn("__k", norm(F.col(key)))
    return keyed.join(exploded, "__k", how).drop("__k")


def semi(left: DataFrame, right: DataFrame, keys: Sequence[str], anti: bool = False) -> DataFrame:
    """``IN (subquery)`` as a left semi join (or ``NOT IN``-style anti join)."""
    return left.join(right.select(*keys), list(keys), "left_anti" if anti else "left_semi")


def correlated_agg(left: DataFrame, right: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                   zero_fill: Sequence[str] = ()) -> DataFrame:
    """A per-row scalar subquery as pre-aggregation plus a left join; ``zero_fill``
    names count columns that read 0 (not NULL) when nothing matches."""
    pre = right.groupBy(*keys).agg(*aggs)
    out = left.join(pre, list(keys), "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out
