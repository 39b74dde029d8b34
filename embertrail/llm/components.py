"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embertrail.llm.texts import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node in ``links`` (a, b: bigint).

    ``component`` is the smallest node reachable.  Each round hangs every
    node's neighbours on the smallest node near it, first the larger
    neighbours, then the smaller ones; links stay at most as many as before
    and trees flatten in a logarithmic number of rounds.  Each round is
    written, so lineage does not grow.  The nodes' roots are written too:
    their join with the links then shuffles both sides or neither, and the
    links of a node with very many neighbours can be split.
    """
    tree = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"))
    before = None
    while before != (state := _state(tree)):
        before = state
        tree = _written(_hang_smaller(_hang_larger(tree)))
    roots = tree.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _written(links: DataFrame) -> DataFrame:
    return settle(links.distinct(), "links")


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = settle(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = settle(links.groupBy("a").agg(F.min("b").alias("root")), "roots")
    hung = links.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.unionByName(least.select("a", F.col("root").alias("b")))
