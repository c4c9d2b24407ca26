"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the ``long`` edges (a, b), component being its smallest node.

    Alternating large-star and small-star steps hang every node on the smallest
    neighbour seen so far until nothing changes, which takes a number of rounds
    logarithmic in the longest path.  A round aggregates and joins edge rows, so
    no component is ever collected; each round is written to the shared
    checkpoint folder and the previous one removed.  Smallest neighbours are stored
    before edges are joined with them, so adaptive execution can split a hub.  Edges with a null end or
    from a node to itself are left out.
    """
    now = materialize(_downward(edges.select("a", "b").where("a != b")))
    before = None
    while (state := _checksum(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(_downward(large.where("a != b")))
        discard(least)
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m")))
        small = (large.join(least, "a")
                      .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                      .select("e.*").where("a != b"))
        after = materialize(_downward(small))
        for table in (now, large, least):
            discard(table)
        now = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
