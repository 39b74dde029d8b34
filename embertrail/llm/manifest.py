"""A Merkle manifest of a dataset, with the proof of every row.

Every row is a leaf; rows of one tree stand in order, and every eight
neighbours have a parent whose digest is that of theirs, up to one root.  The
roots of all trees form a tree of their own, whose root stands for the whole
dataset.  A row's proof is the digests beside its path to that root: with
them anyone can tell whether a row is what the root was made from.

The proofs are found by pointer jumping.  A node holds the digests beside the
way to one of its ancestors; joined with the segment of that ancestor, it
reaches twice as far.  The rows of a run share the way from their parent up,
so they join it last, when it has reached the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embertrail.llm.texts import settle
from embertrail.operators.sizing import broadcast_if_small
from embertrail.sources.tables import read_table

FAN_OUT = 8

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Ancestors, each with up to some kilobytes of digests, that are sent to all tasks.
BROADCAST_ANCESTORS = 10_000


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts joined, in hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length before it, and ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts))


def tree_key(value: Column) -> Column:
    """A text never null that sorts as ``value`` does, null first."""
    return F.when(value.isNull(), "").otherwise(F.concat(F.lit("="), value))


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each leaf's ``place`` in its tree and the tree's ``size``, however many rows one tree has."""
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = settle(ordered.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    # Ids hold the number of the task above 33 bits for the row.
    task = F.shiftright("row", 33)
    tasks = rows.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("task")) - F.col("n")
    size = F.sum("n").over(Window.partitionBy("tree"))
    shifts = settle(tasks.select("tree", "task", (before - F.col("first")).alias("shift"), size.alias("size")), "manifest-tasks")
    numbered = rows.withColumn("task", task).join(broadcast_if_small(shifts, BROADCAST_ANCESTORS), ["tree", "task"])
    return numbered.withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """One node for every eight neighbours: their digests in order and its own.

    The only leaf of a tree is its root, so its parent has the same digest.
    """
    members = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda node: node["digest"])
    place = F.floor(F.col("place") / FAN_OUT).cast("bigint")
    grouped = nodes.groupBy("tree", place.alias("place")).agg(F.first("size").alias("below"), members.alias("members"))
    lone = (F.col("below") == 1) & F.lit(level == 1)
    own = F.when(lone, F.col("members")[0]).otherwise(digest(F.array_join("members", "")))
    size = F.ceil(F.col("below") / FAN_OUT).cast("bigint")
    return grouped.select("tree", F.lit(level).alias("level"), "place", size.alias("size"), "members", own.alias("digest"))


def _beside(members: Column, at: Column) -> Column:
    """The digests left and right of one of ``members``, joined."""
    left = F.array_join(F.slice(members, F.lit(1), at), "")
    right = F.array_join(F.slice(members, at + 2, F.lit(FAN_OUT)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def _ways(levels: list[DataFrame]) -> DataFrame:
    """For each node above the leaves that is no root: the digests beside its way to the root."""
    nodes = reduce(DataFrame.unionByName, levels)
    children = nodes.where("level > 1").select("*", F.posexplode("members").alias("at", "member"))
    ways = settle(
        children.select(
            "tree",
            (F.col("level") - 1).alias("level"),
            (F.col("place") * FAN_OUT + F.col("at")).alias("place"),
            F.col("level").alias("to_level"),
            F.col("place").alias("to_place"),
            F.array(_beside(F.col("members"), F.col("at"))).alias("way"),
        ),
        "manifest-ways",
    )
    reach = 1
    while reach < len(levels) - 1:
        # Ancestors this far up are few in the end, and then have very many descendants.
        further = ways.where(F.col("level") > reach).select(
            F.col("tree").alias("a_tree"),
            F.col("level").alias("a_level"),
            F.col("place").alias("a_place"),
            F.col("to_level").alias("a_to_level"),
            F.col("to_place").alias("a_to_place"),
            F.col("way").alias("a_way"),
        )
        same = (F.col("tree") == F.col("a_tree")) & (F.col("to_level") == F.col("a_level")) & (F.col("to_place") == F.col("a_place"))
        met = ways.join(broadcast_if_small(further, BROADCAST_ANCESTORS), same, "left")
        ways = settle(
            met.select(
                "tree",
                "level",
                "place",
                F.coalesce("a_to_level", "to_level").alias("to_level"),
                F.coalesce("a_to_place", "to_place").alias("to_place"),
                F.when(F.col("a_way").isNull(), F.col("way")).otherwise(F.concat("way", "a_way")).alias("way"),
            ),
            "manifest-ways",
        )
        reach *= 2
    return ways


def prove(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Join the leaves of each ``tree`` under one root, in the given order.

    ``leaves`` has tree (text, not null), digest, and any other columns.
    Returns the leaves with ``way``, the digests left and right of the path at
    each step up to the tree's root, and the roots (tree, digest).
    """
    placed = settle(_placed(leaves, order), "manifest-places")
    size = placed.agg(F.max("size")).first()[0] or 1
    levels = [settle(_parents(placed, 1), "manifest-nodes")]
    while (size := -(-size // FAN_OUT)) > 1:
        levels.append(settle(_parents(levels[-1].where("size > 1"), len(levels) + 1), "manifest-nodes"))
    roots = reduce(DataFrame.unionByName, levels).where("size = 1").select("tree", "digest")
    ways = _ways(levels).where("level = 1").select("tree", F.col("place").alias("parent"), "way")
    parents = levels[0].select("tree", F.col("place").alias("parent"), "members").join(ways, ["tree", "parent"], "left")
    found = placed.withColumn("parent", F.floor(F.col("place") / FAN_OUT).cast("bigint")).join(parents, ["tree", "parent"])
    step = F.array(_beside(F.col("members"), (F.col("place") % FAN_OUT).cast("int")))
    above = F.coalesce("way", F.slice(step, 1, 0))
    way = F.when(F.col("size") > 1, F.concat(step, above)).otherwise(above)
    return found.select(*leaves.columns, way.alias("way")), roots


def fold(leaf: Column, way: Column) -> Column:
    """The root that a leaf's digest leads to with the digests beside its way."""
    return F.aggregate(way, leaf, lambda own, step: digest(step["left"], own, step["right"]))


def manifest(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Prove every leaf of every tree up to the root of all trees.

    Returns ``leaves`` with subroot (of the leaf's tree), root, and way (the
    digests left and right of the path at each step).  Trees stand in the order
    of their keys.  Repeated rows are leaves of their own.
    """
    proven, roots = prove(leaves, order)
    trees = settle(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), "manifest-trees")
    upper, top = prove(trees, ["key"])
    above = upper.select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("way").alias("above"))
    root = top.first()
    joined = proven.join(broadcast_if_small(settle(above, "manifest-trees"), BROADCAST_ANCESTORS), "tree")
    return joined.select(
        *leaves.columns,
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.concat("way", "above").alias("way"),
    )


def checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document, and check the proofs against rows of which a third have a changed text.

    The changed rows have A to Z in lower case, so those without capitals still pass.
    """
    docs = read_table(spark, tables_dir, "documents").select(*LEAF_COLUMNS)
    *others, text = (F.col(name) for name in LEAF_COLUMNS)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = docs.select(
        "doc_id",
        tree_key(F.col("lang")).alias("tree"),
        row_digest(*others, text).alias("digest"),
        F.when(changed, row_digest(*others, F.translate(text, letters, letters.lower()))).alias("changed"),
    )
    found = manifest(settle(rows, "manifest-rows"), ["doc_id", "digest"])
    beside = F.transform("way", lambda step: F.concat(step["left"], step["right"]))
    return found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        digest(F.array_join(beside, "")).alias("proof_sha256"),
        fold(F.coalesce("changed", "digest"), F.col("way")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
