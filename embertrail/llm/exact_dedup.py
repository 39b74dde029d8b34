"""Exact duplicates by a persistent digest index.

The index is a table bucketed and sorted by text digest.  Each new set of
documents is reduced to one row per digest, anti-joined with the index bucket
by bucket, and only digests not seen before are appended.  Adding documents
therefore never shuffles or rewrites what the index already holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.llm.texts import one_row_each, settle
from embertrail.sources.tables import read_table
from embertrail.workspace import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space made one space; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """Digests of all texts added so far, each with the id of the document that stays.

    ``path`` holds the index; opening the same path again, also in a later
    session, continues it with the bucket count it was made with.  One writer
    at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (digest, keep_id; one row each) not yet indexed.

        Adding the same rows again, as after a crash, appends nothing.
        """
        known = self.spark.table(self.table).select("digest")
        fresh = groups.select("digest", "keep_id").join(known.hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        return self.spark.read.schema("digest BINARY, keep_id BIGINT").parquet(self.path)


def duplicate_groups(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Give each document the document that stays for its text, and index new texts.

    Returns doc_id, digest, keep_id, group_size (equal texts among ``docs``)
    and kept, one row per input row.  Of equal texts the smallest doc_id
    stays, unless the index already holds the text.  Rows alike in doc_id and
    text are one document and get equal rows; a null doc_id stays only in a
    group without any other.  An empty input gives an empty result.
    """
    light = settle(docs.select("doc_id", text_digest(docs["text"]).alias("digest")), "digests")
    groups = settle(
        light.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    index.add(groups)
    decided = groups.select("digest", "group_size").join(index.entries(), "digest")
    # Written first, so that the last join shuffles both sides and can split a text copied very often.
    return light.join(settle(decided, "digest-decisions"), "digest").select(
        "doc_id",
        "digest",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return one whole row of ``docs``, with all its columns, for each text new to the index."""
    kept = duplicate_groups(docs, index).where("kept").select("doc_id", "digest")
    return one_row_each(docs, kept, text_digest(docs["text"]))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder under the shared folder."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, new_run_dir(spark, "digest-index"), buckets)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: the one that stays for its text, the number of equal texts, and the digest."""
    groups = duplicate_groups(read_table(spark, tables_dir, "documents"), new_index(spark))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""
