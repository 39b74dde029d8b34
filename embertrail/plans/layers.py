"""Jobs that compare staged files with the tables built from them, record by record.

Records are compared as JSON values: the order of keys, spacing and escapes
make no difference.  A digest of the value stands for it in joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.json_fields import record_variant
from embertrail.operators.sizing import spread_input
from embertrail.plans.upkeep import due_files
from embertrail.sources import loading, staging
from embertrail.sources.tables import (
    ENHANCED_TABLE,
    EVENT_KEY,
    FEED_TABLE,
    LOAD_HISTORY_TABLE,
    STAGED_FILES_TABLE,
    read_table,
    table_path,
    write_table,
)
from embertrail.workspace import new_run_dir


def value_digest(record: Column) -> Column:
    """Digest of a VARIANT's value; null for null.  Its JSON text has sorted keys and no spacing."""
    return F.sha2(F.to_json(record), 256)


def _read_records(files: DataFrame, path: str) -> DataFrame:
    """Parse all staged files once: name, version, reason if rejected, and digest, text and event key of each record."""

    def entry(both: Column) -> Column:
        record = both["records"]
        fields = staging.typed_fields(record)
        key = (fields[c] for c in ("user_login", "datetime_iso8601", "user_event"))
        return F.struct(
            value_digest(record).alias("value"), both["texts"].alias("raw_log"), *(k.alias(n) for k, n in zip(key, EVENT_KEY))
        )

    parsed = staging.parsed_files(files.select(*staging.STAGE_COLUMNS))
    parsed.select("file_name", "last_modified", "reason", F.transform(F.arrays_zip("records", "texts"), entry).alias("records")).write.parquet(path)
    return files.sparkSession.read.parquet(path)


def _feed_values(feed: DataFrame) -> DataFrame:
    """Rows of the raw table with the digest of their value, null for invalid JSON."""
    return spread_input(feed).select("raw_log", value_digest(record_variant(F.col("raw_log"))).alias("value"))


def trace_files_through_layers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """For each accepted staged file: how many of its records are in the raw and enriched tables, or there too often.

    ``surplus_raw`` counts records that the raw table holds more often than
    all accepted files together.
    """
    work = work_dir or new_run_dir(spark, "trace_files_through_layers")
    files = _read_records(read_table(spark, tables_dir, STAGED_FILES_TABLE), f"{work}/file_records").where("reason IS NULL")
    records = files.select("file_name", F.inline("records")).drop("raw_log")
    feed = _feed_values(read_table(spark, tables_dir, FEED_TABLE)).where("value IS NOT NULL")
    in_feed = feed.groupBy("value").agg(F.count("*").alias("in_feed"))
    held = records.groupBy("value").agg(F.count("*").alias("in_files")).join(in_feed, "value").select(
        "value", F.lit(1).alias("found"), (F.col("in_feed") > F.col("in_files")).cast("int").alias("surplus")
    )
    known = read_table(spark, tables_dir, ENHANCED_TABLE).select(*EVENT_KEY).distinct().withColumn("known", F.lit(1))
    per_file = (
        records.join(held, "value", "left")
        .join(known, list(EVENT_KEY), "left")
        .groupBy("file_name")
        .agg(*(F.sum(c).alias(c) for c in ("found", "surplus", "known")))
    )
    loaded = loading.loaded_names(read_table(spark, tables_dir, LOAD_HISTORY_TABLE)).withColumn("loaded", F.lit(True))
    counted = files.select("file_name", F.size("records").cast("bigint").alias("records"))
    number = lambda name, alias: F.coalesce(name, F.lit(0)).cast("bigint").alias(alias)
    return counted.join(per_file, "file_name", "left").join(loaded, "file_name", "left").select(
        "file_name",
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        "records",
        number("found", "in_raw"),
        number("surplus", "surplus_raw"),
        number("known", "in_enhanced"),
    )


def repair_feed_logs(
    spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Make the scheduled loader's raw table hold every record of the accepted files as often as they do.

    Rows whose value is in no accepted file, and rows that are not valid JSON,
    stay.  The load history then shows every accepted file as loaded in its
    present version; rejected files are listed in ``<work_dir>/rejected_files``.
    """
    work = work_dir or new_run_dir(spark, "repair_feed_logs")
    staged = read_table(spark, tables_dir, STAGED_FILES_TABLE)
    files = _read_records(staged, f"{work}/file_records")
    staging.rejected_files(files).write.parquet(f"{work}/rejected_files")
    records = files.where("reason IS NULL").select(F.inline("records"))
    others = _feed_values(read_table(spark, tables_dir, FEED_TABLE)).join(records.select("value").distinct(), "value", "left_anti")
    write_table(others.select("raw_log").unionByName(records.select("raw_log")), table_path(work, FEED_TABLE))
    history = read_table(spark, tables_dir, LOAD_HISTORY_TABLE)
    due = due_files(staged.select("file_name", "last_modified"), history)
    outcome = files.withColumnRenamed("records", "rows").where("reason IS NULL").join(due, ["file_name", "last_modified"], "left_semi")
    now = clock or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    entries = loading.history_rows(outcome, F.lit(now))
    write_table(history.select(*entries.columns).unionByName(entries), table_path(work, LOAD_HISTORY_TABLE))
    return read_table(spark, work, FEED_TABLE)
