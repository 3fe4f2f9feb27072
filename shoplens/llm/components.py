"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import reliable_checkpoint


def _lowest(edges: DataFrame, at: str, other: str) -> DataFrame:
    """The smallest neighbour of each vertex; combined before the shuffle."""
    return edges.groupBy(at).agg(F.min(other).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest(both, "u", "v").select("u", F.least("u", "low").alias("low"))
    return (both.where("v > u").join(low, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a vertex, and the vertex, to the smallest of them.

    ``edges`` lead from the larger to the smaller vertex.
    """
    low = _lowest(edges, "u", "v")
    tied = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return tied.union(low.select("u", F.col("low").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``id`` and ``component`` for every vertex that has an edge to another.

    ``component`` is the smallest vertex that can be reached.  Edges may repeat
    and point either way; edges with a null end or from a vertex to itself say
    nothing and are ignored.  Vertices may be of any ordered type.

    Two alternating steps pull each component into a star around its smallest
    vertex.  A step is a combined minimum and a join, so a vertex with very many
    edges is never gathered in one task; adaptive execution splits its join.
    Each round is checkpointed, and only two numbers per round reach the driver.
    """
    current = (edges.where(F.col(left) != F.col(right))
               .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    current, seen = reliable_checkpoint(current), None
    while True:
        mark = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if mark == seen:
            return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
        current, seen = reliable_checkpoint(_small_star(_large_star(current))), mark
