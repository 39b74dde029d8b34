"""Loading staged files into the raw and typed tables, with a load history.

A load parses each file once and stages its outcome - accepted records or a
rejection reason - as a durable table; the rows appended to the target and
the load-history entries are both derived from that staged outcome.  A file
counts as loaded when the history holds a ``LOADED`` entry for its name, so
repeated loads over the same stage take only new (or previously failed)
files; a file rewritten under a loaded name is not picked up again.

Rows and history entries of a load are one batch of two tables: both count
from the moment the history's log names the batch.  A load that stops before
that leaves nothing behind, and the next one takes its files again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embertrail.functions.json_fields import is_valid_json
from embertrail.functions.localtime import truncate_to_second
from embertrail.operators.sizing import broadcast_if_small, spread_input
from embertrail.sources.staging import STAGE_COLUMNS, parsed_files, typed_fields
from embertrail.sources.tables import next_batch, read_batches, write_together

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"

# Folder level that holds one load.
LOAD_COLUMN = "load"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_last_modified", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_parsed", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("first_error", T.StringType()),
    ]
)


def start_history(history: DataFrame, history_path: str, rows: DataFrame | None = None, rows_path: str | None = None) -> None:
    """Begin a load history, and the table that it tells of, with what earlier loads left."""
    frames = {history_path: history} if rows is None else {rows_path: rows, history_path: history}
    write_together(frames, history_path, LOAD_COLUMN, 0)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Entries of all finished loads."""
    return read_batches(spark, history_path, LOAD_COLUMN).drop(LOAD_COLUMN)


def read_loaded(spark: SparkSession, rows_path: str, history_path: str) -> DataFrame:
    """Rows of all finished loads of the table at ``rows_path``."""
    return read_batches(spark, rows_path, LOAD_COLUMN, history_path).drop(LOAD_COLUMN)


def loaded_names(history: DataFrame) -> DataFrame:
    """Distinct names with a LOADED entry in the history."""
    return history.where(F.col("status") == LOADED).select("file_name").distinct()


def files_not_loaded(files: DataFrame, history: DataFrame) -> DataFrame:
    """Staged files without a LOADED entry (names compared exactly).

    Names are compared first and alone, so a long history never makes the
    file contents shuffle; only very many waiting files do.
    """
    waiting = files.select(F.col("file_name").alias("__waiting")).distinct()
    loaded = broadcast_if_small(loaded_names(history))
    waiting = broadcast_if_small(waiting.join(loaded, F.col("__waiting") == F.col("file_name"), "left_anti"))
    # Spread before the join: counting a join's partitions would run it.
    return spread_input(files).join(waiting, F.col("file_name").eqNullSafe(F.col("__waiting")), "left_semi")


def stage_outcome(files: DataFrame, rows: str | Column, staging_path: str) -> DataFrame:
    """Parse files once and write (file, outcome, loaded rows) to ``staging_path``.

    ``rows`` makes a file's rows of its ``records`` or ``texts``.
    """
    parsed = parsed_files(files.select(*STAGE_COLUMNS), spread=False)
    outcome = parsed.select(
        "file_name",
        "last_modified",
        "reason",
        (F.col(rows) if isinstance(rows, str) else rows).alias("rows"),
    )
    outcome.write.mode("errorifexists").parquet(staging_path)
    return outcome.sparkSession.read.parquet(staging_path)


def history_rows(outcome: DataFrame, loaded_at: Column) -> DataFrame:
    """A history entry for every file of a staged outcome."""
    count = F.coalesce(F.size("rows"), F.lit(0)).cast("bigint")
    failed = F.col("reason").isNotNull()
    return outcome.select(
        "file_name",
        F.col("last_modified").alias("file_last_modified"),
        loaded_at.cast("timestamp").alias("loaded_at"),
        F.when(failed, F.lit(LOAD_FAILED)).otherwise(F.lit(LOADED)).alias("status"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(count).alias("rows_parsed"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(count).alias("rows_loaded"),
        F.col("reason").alias("first_error"),
    )


def _append_load(
    files: DataFrame,
    rows: str | Column,
    target_path: str,
    history_path: str,
    staging_path: str,
    clock: dt.datetime,
) -> DataFrame:
    outcome = stage_outcome(files, rows, staging_path)
    accepted = outcome.where(F.col("reason").isNull())
    if isinstance(outcome.schema["rows"].dataType.elementType, T.StructType):
        appended = accepted.select(F.inline(F.col("rows")))
    else:
        appended = accepted.select(F.explode(F.col("rows")).alias("raw_log"))
    entries = history_rows(outcome, F.lit(clock))
    load = next_batch(outcome.sparkSession, history_path)
    write_together({target_path: appended, history_path: entries}, history_path, LOAD_COLUMN, load)
    return appended


def copy_into_raw(
    files: DataFrame,
    raw_path: str,
    history_path: str,
    staging_path: str,
    clock: dt.datetime,
    prefix: str = "",
) -> DataFrame:
    """Append every record of the accepted files (under ``prefix``) to the raw table.

    Each record becomes one ``raw_log`` row holding its JSON text.  Rejected
    files add no rows; every attempted file gets a history entry with its
    status, row counts and first error.  Returns the appended rows.
    """
    picked = spread_input(files.where(F.col("file_name").startswith(prefix)) if prefix else files)
    return _append_load(picked, "texts", raw_path, history_path, staging_path, clock)


def copy_into_incremental(
    files: DataFrame,
    history: DataFrame,
    raw_path: str,
    history_path: str,
    staging_path: str,
    clock: dt.datetime,
    prefix: str = "",
) -> DataFrame:
    """:func:`copy_into_raw` over the files the history does not show as loaded."""
    picked = files_not_loaded(files.where(F.col("file_name").startswith(prefix)), history)
    return _append_load(picked, "texts", raw_path, history_path, staging_path, clock)


def typed_rows(load_ltz: Column) -> Column:
    """A file's records as structs of the typed table's columns."""

    def typed_row(record: Column, i: Column) -> Column:
        return F.struct(
            F.col("file_name").alias("log_file_name"),
            (i + 1).cast("bigint").alias("log_file_row_id"),
            load_ltz.alias("load_ltz"),
            *[expr.alias(name) for name, expr in typed_fields(record).items()],
        )

    return F.transform("records", typed_row)


def copy_into_transform(
    files: DataFrame,
    history: DataFrame,
    typed_path: str,
    history_path: str,
    staging_path: str,
    clock: dt.datetime,
    prefix: str = "",
) -> DataFrame:
    """Load not-yet-loaded files (under ``prefix``) into the typed table, with lineage and load time."""
    load_ltz = truncate_to_second(F.lit(clock).cast("timestamp"))
    return _append_load(
        files_not_loaded(files.where(F.col("file_name").startswith(prefix)), history),
        typed_rows(load_ltz),
        typed_path,
        history_path,
        staging_path,
        clock,
    )


def insert_json_records(spark: SparkSession, records: Sequence[str], raw_path: str) -> DataFrame:
    """Append records given as JSON text to the raw table, all or none.

    Every text must be one strict JSON value; otherwise nothing is appended
    and ``ValueError`` names the first bad text.
    """
    given = spark.createDataFrame([(r,) for r in records], "raw_log string")
    bad = given.where(~is_valid_json(F.col("raw_log"))).limit(1).collect()
    if bad:
        raise ValueError(f"not a single strict JSON value: {bad[0]['raw_log']!r}")
    rows = given.select(F.to_json(F.parse_json("raw_log")).alias("raw_log"))
    rows.write.mode("append").parquet(raw_path)
    return rows


def load_timestamp(rows: DataFrame, clock: dt.datetime) -> DataFrame:
    """Rows stamped with the load time ``clock`` truncated to whole seconds."""
    return rows.withColumn("load_ltz", truncate_to_second(F.lit(clock).cast("timestamp")))
