"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.common import saved


def _stars(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    return edges.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component, by alternating large-star and small-star steps.

    ``edges`` has two long columns, ``a`` and ``b``, in any order and with repeats; loops and nulls
    are ignored. Returns ``node`` and ``root``, one row per node that has an edge; an empty graph gives
    no rows. Every step only takes minima per node and joins them back, so a node with many
    neighbours is pre-aggregated and its join can be split; each step ends in a saved table.
    """
    a, b = F.col("a"), F.col("b")
    now = saved(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges"
    )
    state = None
    while True:
        # Large star: neighbours above a node move to the smallest node next to it.
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _stars(both.where("v > u"), low).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: a node and its neighbours below it move to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _stars(large, low).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        now = saved(small.union(low.select("u", F.col("m").alias("v"))).distinct(), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = seen
