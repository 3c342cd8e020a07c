"""Groups of rows that belong together through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir


def joined_groups(members: DataFrame, item: str, group: str) -> DataFrame:
    """``item`` and its ``root``: the smallest item that it reaches through
    shared groups, directly or through other items.

    ``members`` names an item and a group in each row; a link between two
    items is a group of two, and NULLs belong nowhere.  In each step a group
    takes the smallest root of its items, an item the smallest of its groups,
    and then that item's own root, so chains shrink by more than half.  Minima
    are combined before they are shuffled, and the items of a group are never
    paired.
    """
    checkpoint_dir(members.sparkSession)
    members = members.select(F.col(item).alias("item"), F.col(group).alias("group")).dropna().distinct().checkpoint()
    state, seen = members.select("item", F.col("item").alias("root")).distinct(), None
    while True:
        lowest = members.join(state, "item").groupBy("group").agg(F.min("root").alias("root"))
        hung = members.join(lowest, "group").groupBy("item").agg(F.min("root").alias("near"))
        roots = hung.select(F.col("item").alias("near"), F.col("near").alias("root"))
        state = hung.join(roots, "near").select("item", "root").checkpoint()
        last, seen = seen, state.agg(F.sum(F.xxhash64("item", "root").cast("decimal(38,0)"))).first()[0]
        if last == seen:
            return state.withColumnRenamed("item", item)
