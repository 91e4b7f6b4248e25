"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewgate.session import materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select(F.col("high").alias("centre"), F.least("high", "least").alias("least"))
    larger = both.where(F.col("low") > F.col("high")).select(F.col("high").alias("centre"), F.col("low").alias("node"))
    return larger.join(smallest, "centre").select(F.col("node").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").where(F.col("low") != F.col("least"))
    return (smallest.select("high", F.col("least").alias("low"))
            .unionByName(moved.select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for each node with an edge to another node; the
    component's id is its smallest node.

    ``edges`` has two integer columns. Each round ties neighbours to the
    smallest node near them, which needs about as many rounds as the logarithm
    of the longest path; every round is written to the shared folder, so a
    lost executor repeats one round at most.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = materialized(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        edges, before = materialized(_small_star(_large_star(edges))), state
