"""Manifests against trees built one digest at a time."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from embertrail.llm import manifest
from tests.llm.rows import document_rows, documents


def sha(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a row of leaves, and what stands left and right of each leaf's way."""
    ways: list[list[tuple[str, str]]] = [[] for _ in digests]
    level, width = digests, 1
    while len(level) > 1:
        for leaf, way in enumerate(ways):
            at = leaf // width
            begin = at - at % 8
            way.append(("".join(level[begin:at]), "".join(level[at + 1 : begin + 8])))
        level, width = [sha(*level[i : i + 8]) for i in range(0, len(level), 8)], width * 8
    return level[0], ways


@pytest.mark.parametrize("sizes", [{"": 1}, {"=a": 8, "=b": 1}, {"": 9, "=de": 600, "=é": 65}, {f"=l{i:02}": 1 + i % 3 for i in range(20)}])
def test_every_leaf_leads_to_the_root(spark, sizes):
    rows = [(key, i, sha(key, str(i))) for key, size in sizes.items() for i in range(size)]
    leaves = spark.createDataFrame(rows, "tree string, doc_id bigint, digest string").repartition(5)
    trees = {key: tree([d for k, _, d in rows if k == key]) for key in sizes}
    root, above = tree([trees[key][0] for key in sorted(sizes)])
    found = manifest.manifest(leaves, ["doc_id"]).withColumn("folded", manifest.fold(F.col("digest"), F.col("way"))).collect()
    assert len(found) == len(rows)
    for row in found:
        subroot, ways = trees[row.tree]
        assert (row.subroot, row.root, row.folded) == (subroot, root, root)
        assert [tuple(step) for step in row.way] == ways[row.doc_id] + above[sorted(sizes).index(row.tree)]


def test_odd_rows_and_no_rows(spark):
    rows = documents(spark).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    values = [F.col(name) for name in ("doc_id", "lang", "text")]
    leaves = rows.select("doc_id", "source", manifest.tree_key(F.col("lang")).alias("tree"), manifest.row_digest(*values).alias("digest"))
    found = manifest.manifest(leaves, ["doc_id", "digest"]).collect()
    expected = []
    for doc_id, text, lang, *_ in document_rows():
        values = (doc_id, lang if doc_id is not None and doc_id % 2 == 0 else None, text)
        expected.append(sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)))
    assert sorted(row.digest for row in found) == sorted(expected)
    assert len({row.root for row in found}) == 1 and len({row.subroot for row in found}) == 2
    assert manifest.manifest(leaves.limit(0), ["doc_id"]).count() == 0


def test_a_changed_leaf_misses_the_root(spark):
    leaves = spark.createDataFrame([("", i, sha(str(i))) for i in range(100)], "tree string, doc_id bigint, digest string")
    changed = F.when(F.col("doc_id") == 41, F.lit(sha("other"))).otherwise(F.col("digest"))
    found = manifest.manifest(leaves, ["doc_id"]).where(manifest.fold(changed, F.col("way")) != F.col("root"))
    assert [row.doc_id for row in found.collect()] == [41]
