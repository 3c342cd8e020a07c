"""Set operations over sources that share most of a schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL of tagged sources; columns a source lacks are typed NULLs."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def key_spine(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """UNION DISTINCT of the key columns of several frames."""
    parts = [df.select(*keys) for df in frames]
    return reduce(lambda a, b: a.union(b), parts).distinct()
