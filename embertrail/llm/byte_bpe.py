"""Byte-level BPE encoding that encodes each distinct word of a corpus once.

Texts are split into pre-tokens with their positions.  Runs of documents send
their distinct pre-tokens, dealt by hash, to tasks that encode each one once;
the ids come back to the run and are put in place by position.  Words travel
without their positions and once per run, so a frequent word costs no more
than a rare one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64

from embertrail.llm.pretokens import PATTERN, Run, WordIds, runs
from embertrail.llm.texts import slices
from embertrail.sources.tables import read_table

# Text bytes whose distinct words are sent together; a task holds their positions besides.
RUN_BYTES = 12 << 20

_COLUMNS = "run bigint, part int, doc_ids array<bigint>, sizes array<bigint>, payload binary"


class Vocabulary:
    """Ranks of byte strings, as read from a ``.tiktoken`` file."""

    def __init__(self, ranks_file: bytes):
        self.ranks_file = ranks_file

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    def encoder(self) -> Callable[[str], list[int]]:
        return _encoding(self.ranks_file).encode_ordinary

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id; ids between the ranks have none."""
        ranks = _ranks(self.ranks_file)
        table = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        return table


def _ranks(ranks_file: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=_ranks(ranks_file), special_tokens={})


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, byte by byte of equal weight, compressed."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _ordered(words: dict[str, int], shards: int) -> list[list[str]]:
    """Distinct words by shard, sorted within."""
    dealt: list[list[str]] = [[] for _ in range(shards)]
    for word in words:
        dealt[crc32(word.encode()) % shards].append(word)
    for part in dealt:
        part.sort()
    return dealt


def _run_id(run: Run) -> int:
    """An id made from the run's documents, the same on every scan."""
    digest = xxh3_64()
    for _, sizes, at in run.parts:
        digest.update(sizes.tobytes())
        digest.update(at.tobytes())
    digest.update("\0".join(run.words))
    return digest.intdigest() - (1 << 63)


def _word_lists(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for run in runs(batches, limit=RUN_BYTES):
        rows, run_id = [], _run_id(run)
        for shard, part in enumerate(_ordered(run.words, shards)):
            if part:
                coded = [word.encode() for word in part]
                lengths = np.fromiter(map(len, coded), np.uint32, len(coded)).tobytes()
                payload = zstandard.compress(lengths + b"".join(coded), 3)
                rows.append({"run": run_id, "part": shard, "sizes": [len(part)], "payload": payload})
        yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema(
        [
            ("run", pa.int64()),
            ("part", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())),
            ("sizes", pa.list_(pa.int64())),
            ("payload", pa.binary()),
        ]
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _encoded_lists(batches: Iterator[pa.RecordBatch], encode: Callable[[str], list[int]]) -> Iterator[pa.RecordBatch]:
    """Encode word lists; a word met before in this task is not encoded again."""
    known: dict[bytes, np.ndarray] = {}
    for batch in batches:
        rows = []
        for row in batch.select(["run", "part", "sizes", "payload"]).to_pylist():
            count = row["sizes"][0]
            data = zstandard.decompress(row["payload"])
            ends = (np.cumsum(np.frombuffer(data, np.uint32, count)) + 4 * count).tolist()
            ids = []
            for begin, end in zip([4 * count, *ends], ends):
                word = data[begin:end]
                if word not in known:
                    known[word] = np.array(encode(word.decode()), np.uint32)
                ids.append(known[word])
            lengths = np.fromiter(map(len, ids), np.uint32, count)
            rows.append(row | {"payload": _pack(np.concatenate([lengths, *ids]))})
        yield _batch(rows)


def _positions(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """For each run, the number of the word at every position, a few documents to a row."""
    for run in runs(batches, limit=RUN_BYTES):
        run_id, order = _run_id(run), np.empty(len(run.words), np.uint32)
        for number, word in enumerate(word for part in _ordered(run.words, shards) for word in part):
            order[run.words[word]] = number
        for k, (part, sizes, at) in enumerate(run.parts):
            row = {"run": run_id, "part": shards + k, "doc_ids": part.column("doc_id").to_pylist()}
            yield _batch([row | {"sizes": sizes.tolist(), "payload": _pack(order[at])}])


def _assembled(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Put the ids of each run's words in place; a run's word lists come before its documents."""
    current, lists, words = None, {}, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["run"] != current:
                current, lists, words = row["run"], {}, None
            if row["part"] < shards:
                lists[row["part"]] = (row["sizes"][0], _unpack(row["payload"]))
                continue
            if words is None:
                parts = [lists[k] for k in sorted(lists)]
                none = np.empty(0, np.uint32)
                lengths = np.concatenate([none, *(ids[:count] for count, ids in parts)])
                words = WordIds(lengths, np.concatenate([none, *(ids[count:] for count, ids in parts)]))
            tokens, bounds = words.place(_unpack(row["payload"]), np.array(row["sizes"], np.int64))
            packed = tokens.astype("<u4").tobytes()
            found = [packed[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(found, pa.binary())], ["doc_id", "tokens"]
            )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every whole text: doc_id and tokens, one row per input row.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers; null
    and empty texts have none.  ``docs`` is scanned twice and must give the
    same rows in the same order each time, as files do; if it does not, the
    job fails rather than mix up ids.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    lists = (
        texts.mapInArrow(lambda it: _word_lists(it, shards), _COLUMNS)
        .repartition(shards, "part")
        .mapInArrow(lambda it: _encoded_lists(it, shared.value.encoder()), _COLUMNS)
    )
    placed = texts.mapInArrow(lambda it: _positions(it, shards), _COLUMNS)
    runs = lists.unionByName(placed).repartition(shards, "run").sortWithinPartitions("run", "part")
    return runs.mapInArrow(lambda it: _assembled(it, shards), "doc_id bigint, tokens binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``tokens`` stand for.

    The table of token bytes is as large as the vocabulary, so every task has it.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.token_bytes()
        for part in slices(batches, "tokens"):
            tokens = [np.frombuffer(ids, "<u4").tolist() for ids in part.column("tokens").to_pylist()]
            decoded = pa.array([b"".join(map(table.__getitem__, ids)) for ids in tokens], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(scan, "doc_id bigint, tokens binary, decoded binary")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document: its number of tokens, and digests of the ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.read(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    found = decode(encode(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return found.select(
        "doc_id",
        (F.length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
