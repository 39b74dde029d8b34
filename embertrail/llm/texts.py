"""Whole texts as flat byte arrays, and durable intermediate tables.

The operators here read each text once in Arrow batches, work on its UTF-8
bytes with numpy, and hand small rows (digests, fingerprints, positions) back
to Spark for grouping and joining.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from embertrail.workspace import new_run_dir

# Text bytes handled at once; a longer text is handled alone, still whole.
SLICE_BYTES = 2 << 20

# The same for scans whose arrays take dozens of bytes for each byte of text.
SMALL_SLICE_BYTES = 1 << 18

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes outside ASCII white space; every byte of a non-ASCII character counts.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Digits, lower-case letters and every byte of a non-ASCII character.
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[ord("0") : ord("9") + 1] = True
WORD_BYTE[ord("a") : ord("z") + 1] = True
WORD_BYTE[0x80:] = True


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return a reader of it.

    Later steps then read what was written: lost executors cannot change or
    lose it, and row ids given while scanning stay the same.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_row_each(docs: DataFrame, kept: DataFrame, mark: Column) -> DataFrame:
    """Rows of ``docs`` whose id and ``mark`` are in ``kept`` (id, mark), repeated rows once.

    Rows are dealt by id and mark together, so texts copied many times are
    spread over tasks before all but one copy is dropped.
    """
    name = spare_name(docs, "row_mark")
    wanted = kept.select(kept[0].alias("kept_id"), kept[1].alias("kept_mark")).distinct()
    marked = docs.withColumn(name, mark)
    same = marked["doc_id"].eqNullSafe(wanted["kept_id"]) & (marked[name] == wanted["kept_mark"])
    return marked.join(wanted, same, "left_semi").dropDuplicates(["doc_id", name]).drop(name)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts and ends; null is empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = filled.buffers()
    offsets = np.frombuffer(bounds, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``word_bytes``, and each text's first word.

    The third array has one entry more than there are texts, so text ``i``
    has the words ``first[i]`` to ``first[i + 1]``.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def row_ids(first: int, count: int) -> np.ndarray:
    """Ids of ``count`` rows of this task, counted from ``first``.

    Unique over the tasks of one stage.  Write the rows with ``settle``
    before using the ids more than once.
    """
    return (TaskContext.get().partitionId() << 36) + first + np.arange(count, dtype=np.int64)
