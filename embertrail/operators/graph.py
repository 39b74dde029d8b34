"""Connected groups of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_links(members: DataFrame, group: str, member: str) -> DataFrame:
    """Link each member of a group with the group's first member: (a, b), a after b.

    A group of any size thus has one link per member, not one per pair.
    """
    pairs = members.select(F.col(group).alias("g"), F.col(member).alias("a")).distinct()
    return pairs.join(pairs.groupBy("g").agg(F.min("a").alias("b")), "g").where("a > b").select("a", "b").distinct()


def connected_groups(links: DataFrame, work_dir: str) -> DataFrame:
    """(node, first_node) for every node of ``links`` (a, b): the first node it is connected with.

    In turns, every node hangs its later neighbours, then itself and its
    earlier neighbours, on the first node it knows of.  Links never grow in
    number, and chains shorten by a constant factor each time.  Every round is
    written under ``work_dir``, so a lost executor costs one round at most.
    """
    spark, rounds = links.sparkSession, 0

    def written(rows: DataFrame) -> DataFrame:
        nonlocal rounds
        rounds += 1
        rows.write.parquet(f"{work_dir}/links_{rounds}")
        return spark.read.parquet(f"{work_dir}/links_{rounds}")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    tree = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before, now = None, state(tree)
    while now != before:
        around = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("first"))
        later = around.where("b > a").join(first, "a").select(F.col("b").alias("a"), F.col("first").alias("b"))
        tree = written(later.distinct())
        first = tree.groupBy("a").agg(F.min("b").alias("first"))
        earlier = tree.join(first, "a").where("b > first").select(F.col("b").alias("a"), F.col("first").alias("b"))
        tree = written(earlier.unionByName(first.withColumnRenamed("first", "b")).distinct())
        before, now = now, state(tree)
    roots = tree.select(F.col("b").alias("node")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("first_node")).unionByName(
        roots.withColumn("first_node", F.col("node"))
    )
