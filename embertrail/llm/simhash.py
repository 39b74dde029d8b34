"""Near duplicates by SimHash fingerprints.

Fingerprints that differ in at most ``distance`` of 64 bits agree on all but
``distance`` of any blocks they are cut into.  They are grouped by every
choice of blocks that may agree, and the Hamming distance is checked within
the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from embertrail.llm.components import connected_components
from embertrail.llm.texts import (
    ASCII_LOWER,
    NOT_SPACE,
    SMALL_SLICE_BYTES,
    flat_bytes,
    one_row_each,
    settle,
    slices,
    word_spans,
)
from embertrail.sources.tables import read_table

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

BLOCKS = 6
# A group above this size is dealt anew by finer blocks: any 13 of 16, so that
# at most 2^12 different fingerprints can share a group.
CROWDED = 4096
FINE_BLOCKS = 16

# Shingles whose bits are counted at once.
_COUNTED = 1 << 18


def _single_spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words with one space after each, and their new starts and ends."""
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    new_starts = new_ends - lengths
    out = np.full(int(new_ends[-1]) + 1, 0x20, np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[new_ends] = False
    old = np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    out[inside] = ASCII_LOWER[data[old]]
    return out.tobytes(), new_starts, new_ends


def fingerprints(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text as unsigned 64-bit integers.

    Words are runs without ASCII white space, A-Z lower-cased.  Each run of
    ``words`` words (all words, if fewer) is hashed as often as it occurs; a
    bit is 1 if it is set in over half the hashes.  No words: zero.
    """
    data, offsets = flat_bytes(texts)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    count = np.diff(first)
    if not len(starts):
        return np.zeros(len(count), np.uint64)
    spaced, starts, ends = _single_spaced(data, starts, ends)
    shingles = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), shingles)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles - first[:-1], shingles)
    end = np.minimum(begin + words, first[text + 1]) - 1
    set_bits = np.zeros((len(count), 64), np.int64)
    for at in range(0, len(text), _COUNTED):
        part = slice(at, at + _COUNTED)
        spans = zip(starts[begin[part]].tolist(), ends[end[part]].tolist())
        hashes = np.array([xxh64_intdigest(spaced[s:e], HASH_SEED) for s, e in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        here, change = np.unique(text[part], return_index=True)
        set_bits[here] += np.add.reduceat(bits, change, axis=0, dtype=np.int32)
    majority = set_bits * 2 > shingles[:, None]
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64)


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's doc_id, a hash of its exact text, and its fingerprint as a bigint."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            found = fingerprints(part.column("text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(found)],
                ["doc_id", "text_hash", "fingerprint"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(scan, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _by_blocks(prints: DataFrame, blocks: int, distance: int) -> DataFrame:
    """Each fingerprint once for every choice of ``blocks - distance`` blocks, with those bits."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - distance):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    choices = F.posexplode(F.array([F.lit(mask).cast("bigint") for mask in masks])).alias("choice", "mask")
    return prints.select("fingerprint", choices).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    )


def _linked_within(groups: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint of a group to the first one it can be reached from inside the group."""
    for batch in groups:
        found: list[tuple[int, np.ndarray]] = []
        for group in batch.column("members"):
            rest = group.values.to_numpy(zero_copy_only=False).view(np.uint64)
            while len(rest) > 1:
                root, rest = rest[0], rest[1:]
                reached = [root]
                while reached and len(rest):
                    near = np.bitwise_count(rest ^ reached.pop()) <= distance
                    if near.any():
                        found.append((root, rest[near]))
                        reached.extend(rest[near])
                        rest = rest[~near]
        a = np.repeat(np.array([root for root, _ in found], np.uint64), [len(b) for _, b in found])
        b = np.concatenate([b for _, b in found]) if found else np.empty(0, np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_links(
    prints: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS, crowded: int = CROWDED
) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    Within a group of block-sharing fingerprints the links form stars rather
    than all pairs; what is connected stays the same.
    """
    key = ["choice", "bits"]
    coarse = _by_blocks(prints, blocks, distance)
    sizes = coarse.groupBy(*key).count()
    full = settle(sizes.where(F.col("count") > crowded).select(*key), "crowded-blocks")
    if full.isEmpty():
        keyed = coarse
    else:
        dense = coarse.join(full, key, "left_semi").select("fingerprint").distinct()
        keyed = coarse.join(full, key, "left_anti").unionByName(
            _by_blocks(dense, FINE_BLOCKS, distance).withColumn("choice", -1 - F.col("choice"))
        )
    groups = keyed.groupBy(*key).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return groups.select("members").mapInArrow(lambda it: _linked_within(it, distance), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, text_hash, fingerprint (bigint), component_id (smallest
    doc_id of the group; null if it has none) and kept (one text per group),
    one row per input row.  Null and blank texts have fingerprint zero and
    are grouped like any other.
    """
    marked = settle(with_fingerprints(docs, words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    prints = settle(marked.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    component = connected_components(near_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    label = F.coalesce("component", "fingerprint").alias("component")
    placed = settle(prints.join(component, "fingerprint", "left").select("fingerprint", "first", label), "placed")
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    groups = settle(placed.select("fingerprint", "component").join(firsts, "component"), "near-groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        order.eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Return one whole row of ``docs``, with all its columns, for each group of near duplicates."""
    kept = near_duplicate_groups(docs, words, distance).where("kept").select("doc_id", "text_hash")
    return one_row_each(docs, kept, F.xxhash64("text"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its fingerprint and the smallest doc_id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
