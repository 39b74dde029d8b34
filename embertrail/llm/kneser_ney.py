"""Interpolated modified Kneser-Ney models over byte n-grams, counted and applied at scale.

Counting, discounting and backing off are joins and groupings of n-gram
tables.  For scoring, the logarithm of the interpolated probability is taken
apart into one value per n-gram and one per history, so a text's
log-likelihood is a plain sum over the n-grams it holds.  The table of values
can therefore be cut into shards of bounded size, joined with the documents
one by one, and the partial sums added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embertrail.llm.texts import ASCII_LOWER, flat_bytes, settle, slices

ORDER = 5

# N-grams of a shard: about 100 MB in each task.
SHARD_GRAMS = 4_000_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes (A-Z lower-cased) at each place as one integer, zeros before a text."""
    age = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    lowered = ASCII_LOWER[data].astype(np.uint64)
    grams = lowered.copy()
    for back in range(1, order):
        earlier = lowered[:-back] << np.uint64(8 * back)
        grams[back:] |= np.where(age[back:] >= back, earlier, np.uint64(0))
    return grams


def _mask(size: int) -> int:
    return (1 << 8 * size) - 1


def count_grams(docs: DataFrame, order: int = ORDER, group: str | None = None) -> DataFrame:
    """How often each n-gram of ``order`` bytes occurs in all texts: gram, n, and ``group`` if named."""
    groups = [group] if group else []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = flat_bytes(part.column("text"))
            grams = byte_grams(data, offsets, order)
            if group is None:
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])
                continue
            label = np.repeat(part.column(group).to_numpy(zero_copy_only=False), np.diff(offsets))
            for value in np.unique(label):
                found, n = np.unique(grams[label == value], return_counts=True)
                same = pa.array(np.full(len(found), value, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n), same], ["gram", "n", group]
                )

    schema = "gram bigint, n bigint" + (f", {group} bigint" if group else "")
    texts = docs.select("text", *(F.col(g).cast("bigint") for g in groups))
    return texts.mapInArrow(scan, schema).groupBy("gram", *groups).agg(F.sum("n").alias("n"))


def levels(counts: DataFrame, order: int = ORDER) -> dict[int, DataFrame]:
    """Counts for every order: below the highest, the number of different bytes seen before a gram."""
    found = {order: settle(counts.select("gram", "n"), "gram-counts")}
    for size in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit(_mask(size))).alias("gram")
        found[size] = settle(found[size + 1].groupBy(shorter).agg(F.count("*").alias("n")), "gram-counts")
    return found


def _discount(counts: DataFrame) -> Column:
    """What is taken off a count of 1, 2 and 3 or more, from how many grams have each small count."""
    seen = {r["n"]: r["grams"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    once, twice = seen.get(1, 0), seen.get(2, 0)
    share = once / (once + 2 * twice) if once else 0.5
    taken = []
    for n in (1, 2, 3):
        best = n - (n + 1) * share * seen.get(n + 1, 0) / seen[n] if seen.get(n) else 0.5 * n
        taken.append(float(min(max(best, 0.1), n - 0.05)))
    return F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])


@dataclass
class Model:
    """Probabilities of one order, and all values that scoring adds up.

    ``values`` has key (size and bytes of a gram), as_gram and as_history.
    ``start`` is what every byte adds besides.
    """

    top: DataFrame
    values: DataFrame | None
    start: float


def _key(size: int, gram: str) -> Column:
    return F.col(gram).bitwiseOR(F.lit(size << 56)).alias("key")


def fit(counts: dict[int, DataFrame], sizes: range, base: Model | None = None) -> Model:
    """Interpolate the orders ``sizes``, lowest first, on top of ``base`` (none: all bytes alike)."""
    top, start, values = base.top if base else None, 0.0, None
    for size in sizes:
        level = counts[size].withColumn("off", _discount(counts[size]))
        level = level.withColumn("history", F.shiftrightunsigned("gram", 8))
        freed = level.groupBy("history").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("freed"))
        level = level.join(freed, "history").withColumn("shorter", F.col("gram").bitwiseAND(F.lit(_mask(size - 1))))
        if top is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            level = level.join(top.toDF("shorter", "lower"), "shorter")
        chance = (F.col("n") - F.col("off")) / F.col("total") + F.col("freed") * F.col("lower")
        level = settle(level.withColumn("p", chance), "gram-chances")
        top = level.select("gram", "p")
        gained = F.log("p") - F.log("freed") - F.log("lower")
        own = level.select(_key(size, "gram"), gained.alias("as_gram"), F.lit(0.0).alias("as_history"))
        if size == 1:
            start = float(np.log((level.agg(F.first("freed")).first()[0] or 1) / 256))
        else:
            history = level.groupBy("history").agg(F.log(F.first("freed")).alias("as_history"))
            own = own.unionByName(history.select(_key(size - 1, "history"), F.lit(0.0).alias("as_gram"), "as_history"))
        values = own if values is None else values.unionByName(own)
    return Model(top, add_up(values), start)


def add_up(values: DataFrame) -> DataFrame:
    """One row per key with the sums of its values."""
    return values.groupBy("key").agg(F.sum("as_gram").alias("as_gram"), F.sum("as_history").alias("as_history"))


class GramTable:
    """A hash table in numpy arrays, from grams to their two values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros((1 << bits, 2), np.float32)
        self.sizes = np.unique(keys >> np.uint64(56)).tolist()
        slots = self._slots(keys)
        while len(keys):
            # Of the keys that want a free slot, one gets it; the rest try the next slot.
            free = np.flatnonzero(self.keys[slots] == 0)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]] = keys[placed]
            self.values[slots[placed]] = values[placed]
            left = np.ones(len(keys), dtype=bool)
            left[placed] = False
            keys, values = keys[left], values[left]
            slots = (slots[left] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Both values of each key; zeros if it has none."""
        slots = self._slots(keys)
        there = self.keys[slots]
        # Slots after a taken one are tried until the key or a free slot is met; free slots hold zeros.
        wrong = np.flatnonzero((there != keys) & (there != 0))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[wrong]]
            wrong = wrong[(there != keys[wrong]) & (there != 0)]
        return self.values[slots]

    def sums(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the sum over its places of all values."""
        lengths = np.diff(offsets)
        total = np.zeros(len(lengths))
        filled = np.flatnonzero(lengths)
        if not len(filled) or not self.sizes:
            return total
        grams = byte_grams(data, offsets, max(self.sizes))
        last = offsets[1:][filled] - 1
        for size in self.sizes:
            tag = np.uint64(size << 56)
            found = self.find((grams & np.uint64(_mask(size))) | tag)
            # The first byte follows an empty history, and nothing follows the last byte.
            empty = self.find(np.array([tag]))[0, 1]
            total[filled] += np.add.reduceat(found.sum(axis=1), offsets[:-1][filled], dtype=np.float64)
            total[filled] += empty - found[last, 1]
        return total


def log_likelihoods(docs: DataFrame, values: DataFrame, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, and the sum of ``values`` over its whole text.

    Every shard of the values is joined with all documents, and the partial
    sums of a text are added.
    """
    values = settle(values, "gram-values")
    shards = max(1, -(-values.count() // shard_grams))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    partial = None
    for shard in range(shards):
        part = values.where(F.pmod(F.xxhash64("key"), F.lit(shards)) == shard).toArrow()
        keys = part["key"].to_numpy().view(np.uint64)
        table = GramTable(keys, np.stack([part["as_gram"], part["as_history"]], axis=1).astype(np.float32))
        found = _summed(texts, table)
        partial = found if partial is None else partial.unionByName(found)
    if shards > 1:
        # Repeated rows have equal sums, so their mean serves for each of them.
        added = partial.groupBy("doc_id", "text_hash", "n_bytes").agg(F.avg("total").alias("mean"), F.count("*").alias("n"))
        copies = F.explode(F.array_repeat(F.col("mean") * shards, (F.col("n") / shards).cast("int"))).alias("total")
        partial = added.select("doc_id", "n_bytes", copies)
    return partial.select("doc_id", "n_bytes", "total")


def _summed(texts: DataFrame, table: GramTable) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1 << 19):
            data, offsets = flat_bytes(part.column("text"))
            columns = [
                part.column("doc_id"),
                part.column("text_hash"),
                pa.array(np.diff(offsets)),
                pa.array(shared.value.sums(data, offsets)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_bytes", "total"])

    return texts.mapInArrow(scan, "doc_id bigint, text_hash bigint, n_bytes bigint, total double")
