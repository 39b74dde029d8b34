"""Streaming jobs over a stage directory: ingest, merge per batch, running counts.

Each job is restartable: it keeps its progress in checkpoints under its
work directory, so calling it again after new files land (or after a
crash) continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.localtime import start_of_hour, time_of_day_lookup
from embertrail.operators.enrich import enrich
from embertrail.sources.staging import STAGE_COLUMNS, file_records, parsed_files, typed_records
from embertrail.sources.tables import ENHANCED_COLUMNS, read_batches, write_batch
from embertrail.streaming.change_feed import batch_bounds, merge_batch
from embertrail.streaming.file_ingest import DEFAULT_MAX_FILES_PER_TRIGGER, FileIngest, file_stream


def file_ingest(
    spark: SparkSession,
    stage_path: str,
    work_dir: str,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    after_batch=None,
    as_table: bool = False,
) -> FileIngest:
    """The typed-table ingest of ``stage_path`` with its tables and checkpoint under ``work_dir``.

    ``as_table`` says that the stage is a Parquet table of files.
    """
    return FileIngest(
        spark,
        stage_path,
        typed_path=f"{work_dir}/typed_logs",
        rejects_path=f"{work_dir}/rejected_files",
        checkpoint_path=f"{work_dir}/_checkpoints/ingest",
        max_files_per_trigger=max_files_per_trigger,
        after_batch=after_batch,
        as_table=as_table,
    )


def merge_typed_table(
    spark: SparkSession, typed: DataFrame, locations: DataFrame, target: str, batch_id: int, keep_local_time: bool = False
) -> None:
    """Enrich the whole typed table and insert new event keys into ``target``.

    As in the scheduled merge over the typed table, inserted rows leave
    ``game_event_ltz`` NULL unless ``keep_local_time``.
    """
    columns = ENHANCED_COLUMNS if keep_local_time else [c for c in ENHANCED_COLUMNS if c != "game_event_ltz"]
    merge_batch(spark, enrich(typed, locations, time_of_day_lookup(spark)), target, batch_id, columns)


def per_batch_merger(spark: SparkSession, locations: DataFrame, target: str):
    """An ``after_batch`` hook merging each ingested batch's enriched rows into ``target``.

    Batch ``n`` writes partition ``n + 1``; partition 0 holds the rows the
    table started with.
    """
    tod = time_of_day_lookup(spark)

    def merge_rows(typed: DataFrame, batch_id: int) -> None:
        count, time_range = batch_bounds(typed)
        merge_batch(spark, enrich(typed, locations, tod), target, batch_id + 1, source_rows=count, time_range=time_range)

    return merge_rows


def events_by_time_of_day_stream(
    spark: SparkSession,
    stage_path: str,
    locations: DataFrame,
    counts_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    as_table: bool = False,
):
    """Start a running count of enriched staged events per (weekday, label).

    The count is stateful Structured Streaming aggregation; the state lives in
    the checkpoint, so a restart continues the counts without counting any
    file twice.  After each batch the full, small count table is added to
    ``counts_path`` as that batch; :func:`latest_counts` reads the newest.
    """
    files = file_stream(spark, stage_path, max_files_per_trigger, as_table=as_table)
    typed = typed_records(file_records(parsed_files(files.select(*STAGE_COLUMNS))), None)
    counts = enrich(typed, locations, time_of_day_lookup(spark)).groupBy("dow_name", "tod_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("events")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_path, "batch_id", batch_id)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def account_sharing_stream(
    spark: SparkSession,
    stage_path: str,
    locations: DataFrame,
    alerts_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    as_table: bool = False,
):
    """Start a watch for accounts used from two or more countries within one hour.

    For each gamer and hour the stream keeps the countries and addresses seen,
    without a time limit, since events can come a year late.  The alert is
    added to ``alerts_path`` in the batch that brings the second country, and
    again when more is seen; :func:`latest_alerts` reads the newest of each.
    """
    files = file_stream(spark, stage_path, max_files_per_trigger, as_table=as_table)
    typed = typed_records(file_records(parsed_files(files.select(*STAGE_COLUMNS))), None)
    located = enrich(typed, locations, time_of_day_lookup(spark)).where("gamer_name IS NOT NULL")
    seen = located.groupBy("gamer_name", start_of_hour(F.col("game_event_utc")).alias("hour_utc")).agg(
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.size(F.collect_set("ip_address")).cast("bigint").alias("addresses"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, alerts_path, "batch_id", batch_id)

    return (
        seen.where(F.size("countries") >= 2)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def latest_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The newest alert of each gamer and hour: countries in order, and how many addresses."""
    newest = F.max_by(F.struct("countries", "addresses"), "batch_id").alias("alert")
    alerts = read_batches(spark, alerts_path, "batch_id").groupBy("gamer_name", "hour_utc").agg(newest)
    return alerts.select("gamer_name", "hour_utc", "alert.countries", "alert.addresses")


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest published counts of :func:`events_by_time_of_day_stream`."""
    counts = read_batches(spark, counts_path, "batch_id")
    newest = counts.agg(F.max("batch_id").alias("b")).first()["b"]
    return counts.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
