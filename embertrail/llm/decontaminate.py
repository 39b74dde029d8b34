"""Documents that hold passages of benchmark items, by a prefix-filtered set join.

Each window of an item must occur whole in a document, so its rarest shingle
must occur too.  Only those shingles are joined with the documents; length
and positional bounds and an exact comparison of the window's words follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.llm.texts import (
    ASCII_LOWER,
    SMALL_SLICE_BYTES,
    WORD_BYTE,
    flat_bytes,
    row_ids,
    settle,
    slices,
    spare_name,
    word_spans,
)
from embertrail.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Slots of the in-task filter on shingle hashes, a bit each: 2 MB whatever the benchmark's
# size.  It only thins out what is joined; the join decides.
FILTER_SLOTS = 1 << 24

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """The words of some texts: lower-cased bytes, word bounds, and a hash of each word."""

    def __init__(self, texts: pa.Array):
        data, offsets = flat_bytes(texts)
        self.data = ASCII_LOWER[data]
        self.starts, self.ends, self.first = word_spans(self.data, offsets, WORD_BYTE)
        terms = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _powers(_RADIX, len(data)), dtype=np.uint64, out=terms[1:])
        shift = _powers(_INVERSE, len(data) + 1)[self.starts]
        self.hashes = _mixed((terms[self.ends] - terms[self.starts]) * shift)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        count = np.maximum(self.counts() - size + 1, 0)
        at = np.arange(int(count.sum())) + np.repeat(self.first[:-1] - np.cumsum(count) + count, count)
        total = np.full(len(at), size, np.uint64)
        for i in range(size):
            total = _mixed(total + self.hashes[at + i])
        return at, total

    def joined(self, begin: int, end: int) -> str:
        """Words ``begin`` to ``end`` with one space between."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[begin:end], self.ends[begin:end])).decode()


def item_windows(items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Every window of every item: item_id, its words, and its shingles with their places.

    An item of fewer words than ``words`` is one window; one without words has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            found, ids = Words(part.column("text")), part.column("item_id").to_pylist()
            hashes = {}
            for size in range(1, SHINGLE_WORDS + 1):
                hashes[size] = dict(zip(*(x.tolist() for x in found.shingles(size))))
            rows = []
            for item, begin, end in zip(ids, found.first[:-1].tolist(), found.first[1:].tolist()):
                width = min(words, end - begin)
                size = min(SHINGLE_WORDS, width)
                for at in range(begin, end - width + 1 if width else begin):
                    shingles = [
                        {"place": i, "shingle": int(np.uint64(hashes[size][at + i]).astype(np.int64))}
                        for i in range(width - size + 1)
                    ]
                    rows.append(
                        {"item_id": item, "passage": found.joined(at, at + width), "width": width, "shingles": shingles}
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [
            ("item_id", pa.string()),
            ("passage", pa.string()),
            ("width", pa.int32()),
            ("shingles", pa.list_(pa.struct([("place", pa.int32()), ("shingle", pa.int64())]))),
        ]
    )
    columns = "item_id string, passage string, width int, shingles array<struct<place: int, shingle: bigint>>"
    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(scan, columns)


def _slot_filter(shingles: DataFrame) -> np.ndarray:
    """Which slots hold any of the shingles, eight to a byte; as large for every benchmark."""
    slots = shingles.select(F.pmod("shingle", F.lit(FILTER_SLOTS)).cast("int").alias("slot")).distinct()
    wanted = np.zeros(FILTER_SLOTS, dtype=bool)
    wanted[slots.toArrow().column("slot").to_numpy()] = True
    return np.packbits(wanted, bitorder="little")


def _in_filter(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    # pmod of the signed value is the same as masking, as the slots are a power of two.
    slots = (hashes & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)
    return np.flatnonzero(wanted[slots >> 3] & (1 << (slots & 7)))


def _seen(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Counts of the shingles in the filter, some texts at a time."""
    for part in slices(batches, limit=SMALL_SLICE_BYTES):
        words = Words(part.column("text"))
        for size in sizes:
            _, hashes = words.shingles(size)
            seen, count = np.unique(hashes[_in_filter(hashes, wanted)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(count)], ["shingle", "seen"])


def _shingle_counts(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """How often each of the shingles occurs in all documents; those that never do are left out."""
    wanted = docs.sparkSession.sparkContext.broadcast(_slot_filter(shingles))

    found = docs.select("text").mapInArrow(lambda it: _seen(it, wanted.value, sizes), "shingle bigint, seen bigint")
    return found.groupBy("shingle").agg(F.sum("seen").alias("seen")).join(shingles, "shingle", "left_semi")


def _candidates(docs: DataFrame, prefixes: DataFrame, sizes: list[int], words: int) -> DataFrame:
    """Each document with its places of prefix shingles and the words around each."""
    wanted = docs.sparkSession.sparkContext.broadcast(_slot_filter(prefixes))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 0
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            found = Words(part.column("text"))
            places = []
            for size in sizes:
                at, hashes = found.shingles(size)
                hit = _in_filter(hashes, wanted.value)
                places.append((at[hit], hashes[hit]))
            at, hashes = (np.concatenate(x) for x in zip(*places))
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            text = np.searchsorted(found.first, at, "right") - 1
            low = np.maximum(found.first[text], at - words + 1)
            high = np.minimum(found.first[text + 1], at + words)
            near = [found.joined(a, b) for a, b in zip(low.tolist(), high.tolist())]
            entry = pa.StructArray.from_arrays(
                [
                    pa.array(hashes.view(np.int64)),
                    pa.array(at - found.first[text]),
                    pa.array((at - low).astype(np.int32)),
                    pa.array(near, pa.string()),
                ],
                ["shingle", "at", "before", "near"],
            )
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row_ids(rows, part.num_rows)),
                    part.column("doc_id"),
                    part.column("text_hash"),
                    pa.array(found.counts()),
                    pa.ListArray.from_arrays(pa.array(bounds), entry),
                ],
                ["row", "doc_id", "text_hash", "n_words", "places"],
            )
            rows += part.num_rows

    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(
        scan,
        "row bigint, doc_id bigint, text_hash bigint, n_words bigint, "
        "places array<struct<shingle: bigint, at: bigint, before: int, near: string>>",
    )


def contamination(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside any window of ``words`` item words, and the items.

    Returns doc_id, text_hash, n_words, n_hit and items (distinct item_ids as
    strings, sorted), one row per input row.  Texts are lower-cased (A-Z) and
    cut into runs of digits, ASCII letters and non-ASCII characters.  Null
    texts have no words; windows of items without an id count as hits but
    name no item.
    """
    windows = settle(item_windows(items, words), "item-windows")
    sizes = [r[0] for r in windows.select(F.least("width", F.lit(SHINGLE_WORDS))).distinct().collect()] or [1]
    shingles = windows.select(F.explode("shingles.shingle").alias("shingle")).distinct()
    seen = settle(_shingle_counts(docs, shingles, sizes), "shingle-counts")

    each = windows.select("passage", "width", F.inline("shingles")).distinct()
    rarest = F.min_by(F.struct("shingle", "place"), F.struct("seen", "shingle", "place")).alias("prefix")
    complete = F.count("*") == F.first("width") - F.least(F.first("width"), F.lit(SHINGLE_WORDS)) + 1
    prefixes = settle(
        each.join(seen, "shingle").groupBy("passage").agg(rarest, F.first("width").alias("width"), complete.alias("all"))
        # A window with a shingle that no document holds occurs nowhere.
        .where("all").select("passage", "width", "prefix.shingle", "prefix.place"),
        "window-prefixes",
    )

    scanned = settle(_candidates(docs, prefixes.select("shingle"), sizes, words), "candidate-places")
    places = scanned.select("row", F.inline("places"))
    begin = F.col("before") - F.col("place")
    near = F.split("near", " ")
    hits = settle(
        places.join(prefixes, "shingle")
        .where((begin >= 0) & (begin + F.col("width") <= F.size(near)))
        .where(F.array_join(F.slice(near, begin + 1, F.col("width")), " ") == F.col("passage"))
        .select("row", (F.col("at") - F.col("place")).alias("begin"), "width", "passage")
        .distinct(),
        "window-hits",
    )
    # Windows in order of their first word: each adds the words past the furthest end so far.
    spans = F.array_sort(F.collect_set(F.struct("begin", (F.col("begin") + F.col("width")).alias("end"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("end")),
        lambda a, s: F.struct(
            (a["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["begin"]))).alias("words"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
    )
    n_hit = hits.groupBy("row").agg(covered["words"].alias("n_hit"))
    owners = windows.where("item_id IS NOT NULL").select("passage", "item_id").distinct()
    found = hits.select("row", "passage").distinct().join(owners, "passage").select("row", "item_id").distinct()
    named = found.groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    return (
        scanned.drop("places")
        .join(n_hit, "row", "left")
        .join(named, "row", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, that hold no window of any item."""
    hit = contamination(docs, items, words).where("n_hit > 0").select("doc_id", "text_hash").distinct()
    hit = settle(hit, "contaminated").toDF("hit_id", "hit_hash")
    name = spare_name(docs, "text_hash")
    marked = docs.withColumn(name, F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(hit["hit_id"]) & (marked[name] == hit["hit_hash"])
    return marked.join(hit, same, "left_anti").drop(name)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its words, those inside benchmark passages, and a digest of the items found."""
    found = contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
