"""Aggregations beyond plain ``groupBy().agg()``: conditional and distinct
counts, dispersion, quantiles, ordered collections, weighted ratios, event
studies and half-lives.

All of them are Spark aggregates, so partial aggregation runs on the map
side before the shuffle; collected arrays are capped per group where they
could grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
              having: Column | None = None) -> DataFrame:
    """Grouped (or, with no keys, global) aggregates with an optional HAVING filter."""
    out = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return out.where(having) if having is not None else out


def count_distinct_when(col: str | Column, when: Column | None = None) -> Column:
    """Exact distinct count of ``col``, optionally only where ``when`` holds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(F.when(when, c)) if when is not None else F.count_distinct(c)


def dispersion(col: str) -> list[Column]:
    """Sample and population deviation and the coefficient of variation."""
    c = F.col(col)
    return [F.stddev_samp(c).alias(f"{col}_stddev_samp"), F.stddev_pop(c).alias(f"{col}_stddev_pop"),
            F.try_divide(F.stddev_samp(c), F.avg(c)).alias(f"{col}_cv")]


def conditional_agg(cases: Mapping[str, tuple[str, Column, str | None]]) -> list[Column]:
    """``{name: (kind, condition, column)}`` with kind ``count``, ``sum`` or ``avg``:
    COUNTIF, SUM(CASE ...) and AVG(CASE ...)."""
    out = []
    for name, (kind, cond, col) in cases.items():
        if kind == "count":
            out.append(F.count_if(cond).alias(name))
        elif kind == "sum":
            out.append(F.sum(F.when(cond, F.col(col))).alias(name))
        elif kind == "avg":
            out.append(F.avg(F.when(cond, F.col(col))).alias(name))
        else:
            raise ValueError(kind)
    return out


def quartiles(col: str, accuracy: int = 10_000) -> list[Column]:
    """Approximate first and third quartiles (values present in the data)."""
    q = F.percentile_approx(F.col(col), [0.25, 0.75], accuracy)
    return [q[0].alias(f"{col}_q1"), q[1].alias(f"{col}_q3")]


def value_sketch(col: str, size: int = 2000) -> Column:
    """A sketch of whole numbers that can be stored and merged later.

    With the default ``size`` its quantiles are within 0.2 % of the asked rank
    in 99 of 100 cases; up to ``size`` values are kept exactly.
    """
    return F.kll_sketch_agg_bigint(F.col(col), F.lit(size))


def sketch_quantiles(sketches: DataFrame, keys: Sequence[Column | str], sketch: str, quantiles: Mapping[str, float],
                     count: str) -> DataFrame:
    """Per group of stored sketches, the number of values behind them and their
    quantiles (values present in the data) under the given names."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_bigint(sketch).alias("__all"))
    return merged.select(*merged.columns[:-1], F.kll_sketch_get_n_bigint("__all").alias(count),
                         *(F.kll_sketch_get_quantile_bigint("__all", F.lit(at)).alias(name) for name, at in quantiles.items()))


def collect_ordered(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[Column],
                    limit: int, name: str = "items") -> DataFrame:
    """Per group, an array of structs of ``cols`` in ``order``, at most ``limit`` long.

    Rows are ranked first (a group-limited window keeps only ``limit`` rows per
    group in each task), so a huge group never builds a huge array.
    """
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top = df.withColumn("__rn", rn).where(F.col("__rn") <= limit)
    return (top.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("__rn", *cols))).alias(name))
            .withColumn(name, F.transform(name, lambda x: x.dropFields("__rn"))))


def daily_total(df: DataFrame, ts: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` per calendar day (and keys)."""
    return df.groupBy(*keys, F.to_date(ts).alias("day")).agg(F.sum(value).alias(value))


def ratio_of_sums(num: str, den: str) -> Column:
    """Weighted rate ``sum(num) / sum(den)``; NULL when the denominator sums to 0."""
    return F.try_divide(F.sum(num).cast("double"), F.nullif(F.sum(den).cast("double"), F.lit(0.0)))


def event_study(offset: str, value: str) -> list[Column]:
    """Mean before, on and after the event (offset < 0, = 0, > 0), the peak and
    the earliest offset at the peak."""
    v, o = F.col(value), F.col(offset)
    return [F.avg(F.when(o < 0, v)).alias("avg_before"), F.avg(F.when(o == 0, v)).alias("on_day"),
            F.avg(F.when(o > 0, v)).alias("avg_after"), F.max(v).alias("peak"),
            F.min(F.struct((-v).alias("neg"), o.alias("at"))).getField("at").alias("peak_offset")]


def half_life(df: DataFrame, key: str, offset: str, value: str) -> DataFrame:
    """Per key: the first offset after 0 whose value is at most half of offset 0's,
    and the offset-7 retention; NULL when offset 0 is missing or not positive.

    The baseline is a grouped aggregate joined back on the key, so a key with
    many offsets never lands in one window partition.
    """
    base = df.groupBy(key).agg(F.max(F.when(F.col(offset) == 0, F.col(value))).alias("__b"),
                               F.max(F.when(F.col(offset) == 7, F.col(value))).alias("__w"))
    joined = df.join(base, key)
    halves = joined.groupBy(key).agg(
        F.min(F.when((F.col(offset) > 0) & (F.col("__b") > 0) & (F.col(value) <= F.col("__b") / 2),
                     F.col(offset))).alias("half_life"))
    return base.join(halves, key, "left").select(
        key, "half_life",
        F.try_divide(F.col("__w").cast("double"), F.nullif(F.col("__b").cast("double"), F.lit(0.0)))
        .alias("retention_7"))


def share(value: str, keys: Sequence[str]) -> Column:
    """A row's share of its partition's total (over already-aggregated rows)."""
    return F.col(value) / F.sum(value).over(Window.partitionBy(*keys))
