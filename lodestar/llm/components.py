"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialized


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Reconnect every node's neighbours to the smallest node around it.

    The minimum is a grouped aggregation with map-side combine that is joined
    back, so a node with very many neighbours is never gathered in one task.
    """
    if large:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(low, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node``, ``component``: the smallest node reachable over ``edges(a, b)``.

    Alternates the large-star and small-star steps until the edge list stops
    changing, when every node points straight at the smallest one of its
    component.  Nodes without edges, and edges from a node to itself, give no
    row.  Each round is checkpointed, so plans stay short.
    """
    edges = materialized(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = materialized(_star(_star(edges, large=True), large=False))
