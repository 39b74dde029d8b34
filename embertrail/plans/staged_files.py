"""Jobs over the staging area and the load history: scans, loads and audits.

The staging area is given as a staged-files table ``(file_name,
last_modified, body)``; :func:`embertrail.sources.staging.read_stage` gives
the same shape for a directory of real files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.json_fields import field_text
from embertrail.functions.localtime import time_of_day_lookup, utc_wall_clock
from embertrail.operators.enrich import enrich, with_enriched_count
from embertrail.operators.views import view_logs_current
from embertrail.plans.enhanced import merge_into_enhanced
from embertrail.operators.sizing import spread_input
from embertrail.sources import loading, staging
from embertrail.sources.loading import LOAD_FAILED, LOADED, loaded_names
from embertrail.sources.tables import (
    ENHANCED_COLUMNS,
    ENHANCED_TABLE,
    LOAD_HISTORY_TABLE,
    LOCATIONS_TABLE,
    RAW_TABLE,
    STAGED_FILES_TABLE,
    clustered_by_event_time,
    copy_table,
    read_table,
    table_path,
)
from embertrail.workspace import new_run_dir

# Records each pipeline file is expected to hold.
RECORDS_PER_FILE = 10


def staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged-files table of ``tables_dir``."""
    return read_table(spark, tables_dir, STAGED_FILES_TABLE)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader's history of ``tables_dir``."""
    return read_table(spark, tables_dir, LOAD_HISTORY_TABLE)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# --- scans ---------------------------------------------------------------------


def stage_list_files(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Staged files under ``prefix`` with stored size and modification time."""
    return staging.list_files(staged_files(spark, tables_dir), prefix)


def stage_scan_json(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Records of every accepted staged file, in place: file, position, record text.

    Rejected files are listed with their reason in ``<work_dir>/rejected_files``.
    """
    work = work_dir or new_run_dir(spark, "stage_scan_json")
    files = spread_input(staged_files(spark, tables_dir))
    outcome = loading.stage_outcome(files, "texts", f"{work}/scanned_files")
    staging.rejected_files(outcome).write.parquet(f"{work}/rejected_files")
    rows = outcome.where("reason IS NULL").select("file_name", F.posexplode("rows").alias("place", "record"))
    return rows.select("file_name", (F.col("place") + 1).cast("bigint").alias("position"), "record")


def stage_scan_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First comma-separated field of every line of every staged file."""
    return staging.scan_default(staged_files(spark, tables_dir))


def stage_scan_lineage(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Typed records of accepted files with file name, position and load time."""
    return staging.scan_lineage(staged_files(spark, tables_dir), clock or _now())


def quarantine_malformed_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Files a strict JSON load rejects, written to a quarantine table and returned."""
    work = work_dir or new_run_dir(spark, "quarantine_malformed_files")
    rejected = staging.rejected_files(staging.parsed_files(staged_files(spark, tables_dir)))
    rejected.write.mode("errorifexists").parquet(f"{work}/quarantined_files")
    return spark.read.parquet(f"{work}/quarantined_files")


# --- loads ---------------------------------------------------------------------


def copy_into_raw(
    spark: SparkSession, tables_dir: str, prefix: str = "", clock: dt.datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Load every staged file (under ``prefix``) into a new raw table; returns the rows appended."""
    work = work_dir or new_run_dir(spark, "copy_into_raw")
    loading.copy_into_raw(
        staged_files(spark, tables_dir),
        f"{work}/{RAW_TABLE}",
        f"{work}/{LOAD_HISTORY_TABLE}",
        f"{work}/_staging_load",
        clock or _now(),
        prefix,
    )
    return loading.read_loaded(spark, f"{work}/{RAW_TABLE}", f"{work}/{LOAD_HISTORY_TABLE}")


def _history_copy(spark: SparkSession, tables_dir: str, work: str) -> str:
    path = f"{work}/{LOAD_HISTORY_TABLE}"
    loading.start_history(load_history(spark, tables_dir), path)
    return path


def copy_into_incremental(
    spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None, work_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Load only files (under ``prefix``) the history does not show as loaded; returns the rows this run appends."""
    work = work_dir or new_run_dir(spark, "copy_into_incremental")
    history = _history_copy(spark, tables_dir, work)
    appended = f"{work}/{RAW_TABLE}_appended"
    loading.copy_into_incremental(
        staged_files(spark, tables_dir),
        loading.read_history(spark, history),
        appended,
        history,
        f"{work}/_staging_load",
        clock or _now(),
        prefix,
    )
    return loading.read_loaded(spark, appended, history)


def copy_into_transform(
    spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None, work_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Load not-yet-loaded files (under ``prefix``) into the typed table; returns the rows appended."""
    work = work_dir or new_run_dir(spark, "copy_into_transform")
    history = _history_copy(spark, tables_dir, work)
    loading.copy_into_transform(
        staged_files(spark, tables_dir),
        loading.read_history(spark, history),
        f"{work}/typed_logs",
        history,
        f"{work}/_staging_load",
        clock or _now(),
        prefix,
    )
    return loading.read_loaded(spark, f"{work}/typed_logs", history)


def load_and_build_enhanced(
    spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """First load: all staged files into a new raw table, then view, enrich and write the enriched table."""
    work = work_dir or new_run_dir(spark, "load_and_build_enhanced")
    raw_path = f"{work}/{RAW_TABLE}"
    loading.copy_into_raw(
        staged_files(spark, tables_dir), raw_path, f"{work}/{LOAD_HISTORY_TABLE}", f"{work}/_staging_load", clock or _now()
    )
    time_of_day_lookup(spark).write.mode("errorifexists").parquet(f"{work}/time_of_day_lu")
    rows = enrich(
        view_logs_current(loading.read_loaded(spark, raw_path, f"{work}/{LOAD_HISTORY_TABLE}")),
        read_table(spark, tables_dir, LOCATIONS_TABLE),
        spark.read.parquet(f"{work}/time_of_day_lu"),
    )
    clustered_by_event_time(rows).write.mode("errorifexists").parquet(f"{work}/{ENHANCED_TABLE}")
    return spark.read.parquet(f"{work}/{ENHANCED_TABLE}")


# --- audits --------------------------------------------------------------------


def layer_count_reconcile(spark: SparkSession, tables_dir: str, per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Compare file, raw, view and enriched counts of one load against ``per_file`` records per file.

    One parse of the staged files gives the raw and view layers; the
    enriched count of each view row comes from the range table's coverage
    map, so the enrichment need not be run to be counted.
    """
    files = staged_files(spark, tables_dir)
    records = staging.file_records(staging.parsed_files(files.select(*staging.STAGE_COLUMNS)))
    typed = records.select(
        field_text(F.col("record"), "agent").isNull().alias("__current"),
        *[expr.alias(name) for name, expr in staging.typed_fields(F.col("record")).items()],
    )
    counted = with_enriched_count(typed, read_table(spark, tables_dir, LOCATIONS_TABLE))
    none = F.lit(None).cast("bigint")
    layers = counted.agg(
        none.alias("file_count"),
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count(F.when(F.col("__current"), 1)).cast("bigint").alias("view_rows"),
        F.sum(F.when(F.col("__current"), F.col("enriched_rows"))).cast("bigint").alias("enriched_rows"),
    )
    file_count = files.agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        none.alias("raw_rows"),
        none.alias("view_rows"),
        none.alias("enriched_rows"),
    )
    names = ["file_count", "raw_rows", "view_rows", "enriched_rows"]
    totals = file_count.unionByName(layers).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
    expected = F.col("file_count") * F.lit(per_file)
    return totals.select(
        "file_count",
        expected.cast("bigint").alias("expected_rows"),
        "raw_rows",
        "view_rows",
        "enriched_rows",
        (F.col("raw_rows") == expected).alias("raw_ok"),
        (F.col("view_rows") == expected).alias("view_ok"),
        (F.col("enriched_rows") <= expected).alias("enriched_ok"),
    )


def ingest_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files with no LOADED entry, with their failed-attempt count."""
    history = load_history(spark, tables_dir)
    failures = history.where(F.col("status") == LOAD_FAILED).groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("failed_attempts")
    )
    waiting = staged_files(spark, tables_dir).select("file_name", "last_modified").join(
        loaded_names(history), "file_name", "left_anti"
    )
    return waiting.join(failures, "file_name", "left_outer").select(
        "file_name", "last_modified", F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts")
    )


def stale_rewritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files rewritten after their latest loaded version; the loader will not pick them up."""
    loaded = load_history(spark, tables_dir).where(F.col("status") == LOADED).groupBy("file_name").agg(
        F.max("file_last_modified").alias("loaded_version")
    )
    files = staged_files(spark, tables_dir).select("file_name", "last_modified")
    joined = files.join(loaded, "file_name")
    return joined.where(F.col("last_modified") > F.col("loaded_version")).select("file_name", "loaded_version", "last_modified")


def failed_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose latest load attempt failed, with attempt count and that attempt's error."""
    history = load_history(spark, tables_dir)
    per_file = history.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max_by(F.struct("loaded_at", "status", "first_error"), F.col("loaded_at")).alias("__latest"),
    )
    return per_file.where(F.col("__latest.status") == LOAD_FAILED).select(
        "file_name",
        "attempts",
        F.col("__latest.loaded_at").alias("last_attempt"),
        F.col("__latest.first_error").alias("first_error"),
    )


# Normal delay between an event and the landing of its file.
NORMAL_LAG_MINUTES = 10


def late_events_by_file(spark: SparkSession, tables_dir: str, lag_minutes: int = NORMAL_LAG_MINUTES) -> DataFrame:
    """Per accepted staged file holding late events: records, late records, oldest event and largest lag.

    An event is late when its time is more than ``lag_minutes`` before the
    file's landing time (both as UTC wall clocks); records without a readable
    time are not counted as late.
    """
    files = staged_files(spark, tables_dir)
    records = staging.file_records(staging.parsed_files(files.select(*staging.STAGE_COLUMNS)))
    landed = utc_wall_clock(F.col("last_modified"))
    typed = records.select(
        "file_name",
        "last_modified",
        landed.alias("landed"),
        staging.typed_fields(F.col("record"))["datetime_iso8601"].alias("event_time"),
    ).withColumn("lag_seconds", F.timestamp_diff("SECOND", F.col("event_time"), F.col("landed")))
    late = F.col("event_time") < F.timestamp_add("MINUTE", F.lit(-lag_minutes), F.col("landed"))
    per_file = typed.groupBy("file_name", "last_modified").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_records"),
        F.min(F.when(late, F.col("event_time"))).alias("oldest_late_event"),
        F.max(F.when(late, F.col("lag_seconds"))).cast("bigint").alias("max_lag_seconds"),
    )
    return per_file.where(F.col("late_records") > 0)


def load_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader health per UTC day and status: entries, distinct files, rows parsed and loaded."""
    history = load_history(spark, tables_dir).select(
        F.to_date(utc_wall_clock(F.col("loaded_at"))).alias("load_date"), "status", "file_name", "rows_parsed", "rows_loaded"
    )
    per_file = history.groupBy("load_date", "status", "file_name").agg(
        F.count(F.lit(1)).alias("__entries"), F.sum("rows_parsed").alias("__parsed"), F.sum("rows_loaded").alias("__loaded")
    )
    return per_file.groupBy("load_date", "status").agg(
        F.sum("__entries").cast("bigint").alias("entries"),
        F.count("file_name").cast("bigint").alias("files"),
        F.sum("__parsed").cast("bigint").alias("rows_parsed"),
        F.sum("__loaded").cast("bigint").alias("rows_loaded"),
    )


def periodic_load_then_merge(
    spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Scheduled job: load new files into the raw table, then enrich all of it and merge new keys.

    Inserted rows leave ``game_event_ltz`` NULL, as the scheduled merge's
    insert list omits it.
    """
    work = work_dir or new_run_dir(spark, "periodic_load_then_merge")
    raw_path = f"{work}/{RAW_TABLE}"
    history = f"{work}/{LOAD_HISTORY_TABLE}"
    loading.start_history(load_history(spark, tables_dir), history, read_table(spark, tables_dir, RAW_TABLE), raw_path)
    loading.copy_into_incremental(
        staged_files(spark, tables_dir),
        loading.read_history(spark, history),
        raw_path,
        history,
        f"{work}/_staging_load",
        clock or _now(),
    )
    target = f"{work}/{ENHANCED_TABLE}"
    copy_table(spark, table_path(tables_dir, ENHANCED_TABLE), target)
    source = enrich(view_logs_current(loading.read_loaded(spark, raw_path, history)), read_table(spark, tables_dir, LOCATIONS_TABLE))
    without_ltz = [c for c in ENHANCED_COLUMNS if c != "game_event_ltz"]
    merge_into_enhanced(spark, source, target, insert_columns=without_ltz)
    return spark.read.parquet(target)


# --- DuckDB SQL stating each job's result, over views named as the tables ---

# Every staged file with stored size and modification time.
STAGE_LIST_FILES_SQL = "SELECT file_name, octet_length(body) AS size, last_modified FROM log_files"

# Staged files with no LOADED entry, with failed attempts.
INGEST_BACKLOG_SQL = """
SELECT f.file_name, f.last_modified,
       (SELECT count(*) FROM load_history h WHERE h.file_name = f.file_name AND h.status = 'LOAD_FAILED') AS failed_attempts
FROM log_files f
WHERE NOT EXISTS (SELECT 1 FROM load_history h WHERE h.file_name = f.file_name AND h.status = 'LOADED')
"""

# Files rewritten after their latest loaded version.
STALE_REWRITTEN_FILES_SQL = """
SELECT f.file_name, h.loaded_version, f.last_modified
FROM log_files f
JOIN (SELECT file_name, max(file_last_modified) AS loaded_version FROM load_history
      WHERE status = 'LOADED' GROUP BY file_name) h USING (file_name)
WHERE f.last_modified > h.loaded_version
"""

# Loader health per UTC day and status.
LOAD_HISTORY_AUDIT_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, status, count(*) AS entries,
       count(DISTINCT file_name) AS files, sum(rows_parsed) AS rows_parsed, sum(rows_loaded) AS rows_loaded
FROM load_history GROUP BY ALL
"""

# Files whose latest attempt failed.
FAILED_LOAD_REPORT_SQL = """
SELECT file_name, count(*) AS attempts, max(loaded_at) AS last_attempt,
       arg_max(first_error, loaded_at) AS first_error
FROM load_history GROUP BY file_name
HAVING arg_max(status, loaded_at) = 'LOAD_FAILED'
"""
