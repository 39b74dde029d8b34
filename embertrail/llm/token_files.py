"""Token ids of a corpus in order, stored as compressed byte planes.

Ids are cut into blocks of fixed size.  A block's first bytes, second bytes
and so on are laid side by side and each such plane is compressed by itself:
the high bytes of token ids hardly vary, so they take almost no room.  An
index of plane sizes finds any block without unpacking the others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from embertrail.llm.pretokens import WordIds, byte_level_words, runs, tokenizers_classes
from embertrail.sources.tables import read_table
from embertrail.workspace import new_run_dir

END_ID = 2
BLOCK_IDS = 1 << 16
ID_BYTES = 4

# Pre-tokens given to the tokenizer at once.
CALL_WORDS = 50_000

_FILE_COLUMNS = (
    "part int, start bigint, doc_ids array<bigint>, n_tokens array<bigint>, plane_sizes array<int>, planes binary"
)


def pack_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed size of each plane, block by block, and the planes themselves."""
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
        planes.extend(zstandard.compress(np.ascontiguousarray(plane), 3) for plane in block.T)
    return [len(plane) for plane in planes], b"".join(planes)


def unpack_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    ends = np.cumsum([0, *sizes]).tolist()
    found = [np.frombuffer(zstandard.decompress(planes[a:b]), np.uint8) for a, b in zip(ends, ends[1:])]
    blocks = [np.stack(found[i : i + ID_BYTES], axis=1) for i in range(0, len(found), ID_BYTES)]
    return np.concatenate([np.empty((0, ID_BYTES), np.uint8), *blocks]).view("<u4").ravel()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[str]) -> WordIds:
    """Token ids of each pre-token, many to a call, which costs less than one call or result for each."""
    ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for at in range(0, len(words), CALL_WORDS):
        part = words[at : at + CALL_WORDS]
        found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
        ids.append(np.array(found.ids, np.uint32))
        lengths.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
    return WordIds(np.concatenate(lengths), np.concatenate(ids))


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in doc_id order.

    ``definition`` is the JSON text of a byte-level BPE of the tokenizers
    library; names of special tokens in a text are ordinary text.  Null texts
    count as empty and null doc_ids come first.  Each task writes the
    documents of one range of ids.
    """
    context = docs.sparkSession.sparkContext
    shared, classes = context.broadcast(definition), context.broadcast(tokenizers_classes())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = _tokenizer(shared.value), 0
        for run in runs(batches, byte_level_words, classes.value):
            words = encode_words(tokenizer, list(run.words))
            for part, sizes, at in run.parts:
                ids, bounds = words.place(at, sizes)
                ids = np.insert(ids, bounds[1:], end_id)
                plane_sizes, planes = pack_planes(ids)
                row = {
                    "part": TaskContext.get().partitionId(),
                    "start": start,
                    "doc_ids": part.column("doc_id").to_pylist(),
                    "n_tokens": (np.diff(bounds) + 1).tolist(),
                    "plane_sizes": plane_sizes,
                    "planes": planes,
                }
                start += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("start", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int64())),
            ("plane_sizes", pa.list_(pa.int32())),
            ("planes", pa.binary()),
        ]
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(scan, _FILE_COLUMNS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it) and tokens.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_FILE_COLUMNS).parquet(path)
    # One row for each task that wrote.
    parts = files.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", before.alias("offset"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack_planes(row["plane_sizes"], row["planes"]).tobytes()
                bounds = np.cumsum([0, *row["n_tokens"]])
                tokens = [ids[ID_BYTES * a : ID_BYTES * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                starts = pa.array(bounds[:-1] + row["start"] + row["offset"], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), starts, pa.array(tokens, pa.binary())],
                    ["doc_id", "start", "tokens"],
                )

    return files.join(F.broadcast(offsets), "part").mapInArrow(scan, "doc_id bigint, start bigint, tokens binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back, and tell where each document's ids lie."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        definition = file.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), definition, path)
    found = read_token_files(spark, path)
    return found.select(
        "doc_id",
        "start",
        (F.length("tokens") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
