"""The change feed of the typed event table, consumed by offset.

Typed rows carry the modification instant of the file they came from; a
consumer's offset is the last such instant it has consumed.  Pending rows
are those of accepted files modified after the offset, so reading never
consumes and any number of consumers can keep their own offsets.  Because
the filter is on the staged files' modification time, it reaches the scan
and only new files are parsed.

A merge stages the pending rows once, inserts the enriched rows whose event
key is new into the target, and only then stores the new offset.  The
target grows by batches (``load_batch``), and the log entry that makes a batch
count also holds the offset after it.  A crash before that entry leaves the
rows pending; one after it leaves them consumed, so no row is merged twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.localtime import time_of_day_lookup
from embertrail.operators import merge
from embertrail.operators.enrich import enrich
from embertrail.sources import staging
from embertrail.sources.tables import (
    ENHANCED_COLUMNS,
    ENHANCED_TABLE,
    LOCATIONS_TABLE,
    STAGED_FILES_TABLE,
    read_table,
    table_path,
    batch_log,
    read_batches,
    write_batch,
)
from embertrail.streaming.offsets import as_utc, read_offset, write_offset
from embertrail.workspace import new_run_dir

# Offset of a consumer that has not consumed anything yet.
DEFAULT_OFFSET = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

FEED_COLUMNS = ("log_file_name", "log_file_row_id", "datetime_iso8601", "user_event", "user_login", "ip_address")
BATCH_COLUMN = "load_batch"


def pending_rows(files: DataFrame, offset: dt.datetime) -> DataFrame:
    """Typed rows of accepted files modified after ``offset``, with the file's ``last_modified``."""
    newer = files.where(F.col("last_modified") > F.lit(offset))
    records = staging.file_records(staging.parsed_files(newer.select(*staging.STAGE_COLUMNS)))
    return staging.typed_records(records, None).select(*FEED_COLUMNS, "last_modified")


def pending_summary(rows: DataFrame) -> DataFrame:
    """One row: pending row count and whether any row is pending."""
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("pending_rows")).select(
        "pending_rows", (F.col("pending_rows") > 0).alias("has_data")
    )


def enhanced_rows(target: str, spark: SparkSession) -> DataFrame:
    """The enriched table stored at ``target`` (partitioned by batch) in its eleven columns."""
    return read_batches(spark, target, BATCH_COLUMN).select(*ENHANCED_COLUMNS)


def seed_target(spark: SparkSession, source: str, target: str) -> None:
    """Create a batch-partitioned enriched table holding the rows at ``source`` as batch 0."""
    write_batch(spark.read.parquet(source).select(*ENHANCED_COLUMNS), target, BATCH_COLUMN, 0)


def batch_bounds(typed: DataFrame) -> tuple[int, tuple | None]:
    """Row count and event-time range of a typed batch: bounds for its merge.

    The times are texts, since a faulty event may lie outside Python's years.
    """
    low, high = F.min("datetime_iso8601").cast("string"), F.max("datetime_iso8601").cast("string")
    row = typed.agg(F.count(F.lit(1)).alias("n"), low.alias("lo"), high.alias("hi")).first()
    return row["n"], (row["lo"], row["hi"]) if row["lo"] is not None else None


def merge_batch(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    batch_id: int,
    insert_columns: Sequence[str] = ENHANCED_COLUMNS,
    source_rows: int | None = None,
    time_range: tuple | None = None,
    offset: dt.datetime | None = None,
) -> None:
    """Insert source rows with new event keys into ``target`` as partition ``batch_id``.

    Keys are checked against every other partition; a rerun of a batch whose
    partition is already committed adds nothing.  ``source_rows`` (the
    typed rows the source was enriched from) and ``time_range`` let a small
    batch probe the target without shuffling it.  ``offset`` is recorded with
    the batch.
    """
    existing = read_batches(spark, target, BATCH_COLUMN).where(F.col(BATCH_COLUMN) != F.lit(batch_id)).select(*ENHANCED_COLUMNS)
    new_rows = merge.insert_shape(
        merge.rows_to_insert(source, existing, source_key_bound=source_rows, time_range=time_range), insert_columns
    )
    write_batch(new_rows, target, BATCH_COLUMN, batch_id, offset)


def merge_pending(
    spark: SparkSession,
    files: DataFrame,
    locations: DataFrame,
    target: str,
    offset_path: str,
    staging_dir: str,
    default_offset: dt.datetime = DEFAULT_OFFSET,
) -> dt.datetime | None:
    """Enrich the pending rows, merge new keys into ``target`` and advance the offset.

    Returns the new offset, or None - touching nothing - when no row is pending.
    """
    merged = batch_log(spark, target).agg(F.max("offset").alias("offset")).first()["offset"]
    offset = max(read_offset(spark, offset_path, default_offset), as_utc(merged) if merged else default_offset)
    newest = files.where(F.col("last_modified") > F.lit(offset)).agg(F.max("last_modified").alias("m")).first()["m"]
    if newest is None:
        return None
    newest = as_utc(newest)
    batch_id = int((newest - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    staged = f"{staging_dir}/pending_{batch_id}_{uuid.uuid4().hex[:12]}"
    pending_rows(files, offset).write.parquet(staged)
    rows = spark.read.parquet(staged)
    count, time_range = batch_bounds(rows)
    if count == 0:
        return None
    enriched = enrich(rows, locations, time_of_day_lookup(spark))
    merge_batch(spark, enriched, target, batch_id, source_rows=count, time_range=time_range, offset=newest)
    write_offset(spark, offset_path, newest)
    return newest


# --- jobs over a tables directory ---------------------------------------------


def change_feed_read(spark: SparkSession, tables_dir: str, offset: dt.datetime = DEFAULT_OFFSET) -> DataFrame:
    """Typed rows added since ``offset``; reading does not consume them."""
    return pending_rows(read_table(spark, tables_dir, STAGED_FILES_TABLE), offset).select(*FEED_COLUMNS)


def change_feed_pending(spark: SparkSession, tables_dir: str, offset: dt.datetime = DEFAULT_OFFSET) -> DataFrame:
    """Whether rows are pending after ``offset``, and how many."""
    return pending_summary(pending_rows(read_table(spark, tables_dir, STAGED_FILES_TABLE), offset))


def change_feed_merge(
    spark: SparkSession, tables_dir: str, offset: dt.datetime = DEFAULT_OFFSET, work_dir: str | None = None
) -> DataFrame:
    """Merge the rows pending after ``offset`` into a copy of the enriched table; return it."""
    work = work_dir or new_run_dir(spark, "change_feed_merge")
    target = f"{work}/{ENHANCED_TABLE}"
    seed_target(spark, table_path(tables_dir, ENHANCED_TABLE), target)
    merge_pending(
        spark,
        read_table(spark, tables_dir, STAGED_FILES_TABLE),
        read_table(spark, tables_dir, LOCATIONS_TABLE),
        target,
        f"{work}/feed_offset",
        f"{work}/_feed_staging",
        default_offset=offset,
    )
    return enhanced_rows(target, spark)


# --- change feed over the streamed typed table ---------------------------------


def typed_changes(spark: SparkSession, typed_path: str, after_batch: int) -> DataFrame:
    """Typed rows ingested in batches after ``after_batch``; the batch filter prunes partitions.

    The streaming ingest writes one ``ingest_batch=<id>`` partition per
    micro-batch, so a consumer keeps the last batch id it merged as its
    offset and reads only newer partitions - no file is parsed again.
    """
    return read_batches(spark, typed_path, "ingest_batch").where(F.col("ingest_batch") > F.lit(after_batch))


def latest_batch(spark: SparkSession, typed_path: str) -> int | None:
    """The newest ingest batch id in the typed table, or None when it is empty."""
    return batch_log(spark, typed_path).agg(F.max("batch").alias("b")).first()["b"]
