"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.staging import stage


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every linked id.

    Each step hangs the larger neighbours of every node on the smallest node
    around it, and then does the same with the smaller ones; paths shrink to
    stars in a number of steps that grows with the logarithm of their length.
    Minima are taken before the shuffle and joined back, so that a node with
    very many links isn't gathered in one place.
    """
    pair = lambda a, b: F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    a, b = F.col("low"), F.col("high")
    links = stage(links.select(pair(F.col(left), F.col(right)).alias("p")).select("p.*")
                  .where("low < high").distinct(), "links")
    state = None
    while True:
        around = links.select(a.alias("node"), b.alias("other")).union(
            links.select(b.alias("node"), a.alias("other")))
        smallest = around.groupBy("node").agg(F.min("other").alias("least"))
        hung = (around.where("other > node").join(smallest, "node")
                .select(F.least("least", "node").alias("low"), F.col("other").alias("high")).distinct())
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        below = hung.join(lowest, "high")
        links = stage(below.select(F.col("least").alias("low"), "high").union(
            below.where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high")))
            .distinct(), "links")
        seen, state = state, links.agg(F.count("*"), F.sum(F.xxhash64(a, b).cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(b.alias("id"), a.alias("component")).union(
                links.select(a.alias("id"), a.alias("component")).distinct())
