"""Credentials in texts, told from widely copied examples by who owns them.

Every candidate is found by its form.  How many owners and repositories hold
the same value then tells a sample key that everyone pastes from one that
belongs to a single owner and may be live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from embertrail.llm.texts import row_ids, settle, slices
from embertrail.sources.tables import read_table

# Kinds in their order; the pattern, the group holding the value, and the least length of that value.
KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    # Long runs that mix cases and digits: secrets only if a single owner has them.
    "mixed": (re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"), 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")

# A value held by more owners than this is taken for a copied example.
MOST_OWNERS = 1


def _is_mixed(value: str) -> bool:
    return all(re.search(kind, value) for kind in ("[a-z]", "[A-Z]", "[0-9]"))


def candidates(text: str) -> list[dict]:
    """Spans (code points, end exclusive) that have the form of a secret, by start, then kind."""
    found, taken = [], []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for match in pattern.finditer(text):
            value, (start, end) = match[group], match.span()
            if len(value) < least:
                continue
            if kind not in BASE_KINDS and (not _is_mixed(value) or any(a < end and start < b for a, b in taken)):
                continue
            if kind in BASE_KINDS:
                taken.append((start, end))
            digest = xxh3_64_intdigest(value) - (1 << 63)
            found.append({"start": start, "order": order, "end": end, "value": digest})
    return sorted(found, key=lambda span: (span["start"], span["order"]))


def _scan(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    spans = pa.list_(
        pa.struct([("start", pa.int64()), ("order", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 0
        for part in slices(batches):
            found = [candidates(text or "") for text in part.column("text").to_pylist()]
            columns = [part.column(name) for name in ("doc_id", "owner", "repository")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_ids(rows, part.num_rows)), *columns, pa.array(found, spans)],
                ["row", "doc_id", "owner", "repository", "spans"],
            )
            rows += part.num_rows

    owners = [F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository")]
    return docs.select(F.col("doc_id").cast("bigint"), *owners, "text").mapInArrow(
        scan,
        "row bigint, doc_id bigint, owner string, repository string, "
        "spans array<struct<start: bigint, order: int, end: bigint, value: bigint>>",
    )


def ownership(spans: DataFrame) -> DataFrame:
    """For each value: the number of distinct owners and repositories that hold it.

    Rows without an owner or a repository count as one more of them.
    """
    each = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = each.groupBy("value", "owner").agg(F.count("*").alias("held"))
    return by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("held").alias("repositories"))


def find_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS
) -> DataFrame:
    """Secrets in every whole text: doc_id and ``spans``, one row per row of ``docs``.

    A span has start, kind, end, owners, repositories and live (held by at
    most ``most_owners`` owners).  Assigned values, access keys and long
    hexadecimal runs are always listed; other mixed runs only if live.  Null
    and empty texts have no spans.
    """
    scanned = settle(_scan(docs, owner, repository), "secret-candidates")
    spans = scanned.select("row", "owner", "repository", F.inline("spans"))
    owned = settle(ownership(spans), "secret-owners")
    live = F.col("owners") <= most_owners
    names = F.array(*(F.lit(kind) for kind in KINDS))
    span = F.struct("start", "order", names[F.col("order")].alias("kind"), "end", "owners", "repositories", live.alias("live"))
    told = spans.join(owned, "value").where((F.col("order") < len(BASE_KINDS)) | live)
    listed = told.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    none = F.filter(F.array(F.lit(None).cast(listed.schema["found"].dataType.elementType)), lambda s: F.lit(False))
    return scanned.select("row", "doc_id").join(listed, "row", "left").select(
        "doc_id", F.coalesce("found", none).alias("spans")
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spans_of: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the always-listed spans, and all spans written as kind:start:end."""
    kinds = F.transform("spans", lambda s: s["kind"])
    base = F.filter("spans", lambda s: s["order"] < len(BASE_KINDS))
    return spans_of.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its secrets, and how many of them only its own source holds."""
    return document_secrets(find_secrets(read_table(spark, tables_dir, "documents")))
