"""Connected components of a table of links, and joins with tables of known size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.session import stored

#: Rows of a few numbers that are still sent to every executor.
BROADCAST_ROWS = 1_000_000


def join_counted(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join with a stored table of narrow rows: broadcast if it is counted to be small, else
    by Spark's shuffled join, which splits large keys."""
    small = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id's component: the smallest id that links lead to.

    ``links`` has bigint columns ``a`` and ``b``; returns ``id`` and ``component`` for every id
    that is linked to another.  In each round every node is merged into the neighbour that comes
    first in a random order, which takes a number of rounds logarithmic in the largest component.
    """
    edges = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    merges = []

    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))

    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = stored(both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
                        .select(F.col("a").alias("id"), F.least("first", ranked("a"))["id"].alias("into")), "merges")
        merges.append(merged)
        a, b = merged.toDF("a", "into_a"), merged.toDF("b", "into_b")
        edges = stored(edges.join(a, "a").join(b, "b").where("into_a != into_b")
                       .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(), "links")
    if not merges:
        return edges.toDF("id", "component")
    roots = merges[-1]
    for merged in reversed(merges[:-1]):
        later = roots.toDF("into", "root")
        roots = merged.join(later, "into", "left").select("id", F.coalesce("root", "into").alias("into"))
    roots = stored(roots, "roots")
    smallest = roots.groupBy("into").agg(F.min("id").alias("component"))
    return stored(roots.join(smallest, "into").select("id", "component"), "components")
