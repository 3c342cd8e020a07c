"""Ranking, latest-row and sequence operators.

Where a result needs one row per key (the newest version, the top entry),
the operators use grouped ``max_by``/``min`` over a struct instead of a
``row_number`` window: the aggregate is combined map-side before the shuffle,
so a key holding a third of all rows still costs one row per task.  Windows
are used where the output keeps every row (lags, ranks within small groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows that share the greatest value must be identical (re-polled copies);
    use ``top_n_per_group`` with a tie-break where they may differ.
    """
    order_col = order if isinstance(order, Column) else F.col(order)
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), order_col)
    return (df.groupBy(*keys).agg(picked.alias("__row"))
            .select(*keys, *[F.col("__row").getField(c).alias(c) for c in others])
            .select(*df.columns))


def latest_with_ties(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row at its key's greatest ``order`` value (ties and repeats kept).

    The maximum per key is a grouped aggregate joined back on (keys, order),
    so no single task has to hold all rows of a busy key.
    """
    top = df.groupBy(*keys).agg(F.max(order).alias(order))
    return df.join(top, [*keys, order], "left_semi")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows per group by ``order`` (which should end in a unique tie-break).

    Spark plans this as a group-limited window, so each task keeps only ``n``
    rows per group before the final ranking.
    """
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    out = df.withColumn("__rn", rn).where(F.col("__rn") <= n)
    if rank_col:
        return out.withColumnRenamed("__rn", rank_col)
    return out.drop("__rn")


def previous_value(value: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """The value on the previous row of the same key (``lag``)."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))


def snapshot_delta(value: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Counter minus its previous snapshot, NULL counters read as 0; 0 on the first."""
    cur = F.coalesce(F.col(value), F.lit(0))
    prev = F.lag(cur).over(Window.partitionBy(*keys).orderBy(*order))
    return F.coalesce(cur - prev, F.lit(0)).cast("bigint")


def growth_pct(value: str, keys: Sequence[str], order: Sequence[str], digits: int = 2) -> Column:
    """Percent change from the key's last earlier non-NULL value; NULL if that is 0 or absent."""
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last(F.col(value), ignorenulls=True).over(w)
    return F.round(F.try_divide((F.col(value) - prev) * 100.0, prev), digits)


def equal_buckets(n: int, order: Sequence[Column]) -> Column:
    """Bucket number 1..n over the whole frame, sizes differing by at most one.

    Meant for frames with one row per entity (teams, stations), whose size is
    bounded by the number of entities rather than by the data volume.
    """
    return F.ntile(n).over(Window.orderBy(*order))
