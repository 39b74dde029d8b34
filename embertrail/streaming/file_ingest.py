"""Continuous ingest of staged files into the typed event table.

Files landing under a stage directory are read with Structured Streaming's
``binaryFile`` source, oldest modification time first.  Each micro-batch is
parsed once and written with ``foreachBatch``:

* typed rows (with file lineage and the batch's load time),
* rejected files with their reason,
* the names of all files of the batch, beside the typed table.

A batch counts once its write is in the table's log: a batch replayed after a
crash or a pause (the checkpoint commits only after ``foreachBatch`` returns)
writes anew what did not finish and reuses what did.  Stopping the query pauses the ingest;
starting it again with the same checkpoint resumes where it stopped.  A file
already processed is never read again, even when rewritten under its name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embertrail.operators.sizing import broadcast_if_small
from embertrail.sources import staging
from embertrail.sources.staging import TYPED_COLUMNS
from embertrail.sources.tables import read_batches, read_if_there, write_batch

BATCH_COLUMN = "ingest_batch"

# Schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Columns of a stage kept as a table.
STAGE_TABLE_SCHEMA = "file_name string, last_modified timestamp, body binary"

# Files per micro-batch unless told otherwise, so a large backlog is taken in bounded batches.
DEFAULT_MAX_FILES_PER_TRIGGER = 10_000

# How far behind the newest seen file an unseen file may be and still be read:
# further than any two dates lie apart, so one wrongly dated file hides no others.
DEFAULT_MAX_FILE_AGE = "36500000d"


def file_stream(
    spark: SparkSession,
    stage_path: str,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
    as_table: bool = False,
) -> DataFrame:
    """A stream of staged files ``(file_name, last_modified, body)``, oldest first.

    The stage is a folder of the files themselves or, with ``as_table``, a
    growing Parquet table with one row per file, as :func:`land_files` keeps it.
    A name is taken once either way: a file rewritten under a name already seen
    is ignored.
    """
    reader = spark.readStream.option("maxFileAge", max_file_age).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if as_table:
        return reader.schema(STAGE_TABLE_SCHEMA).parquet(stage_path)
    reader = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    return staging.stage_rows(reader.load(stage_path), stage_path)


def land_files(files: DataFrame, stage_path: str) -> None:
    """Append files to a stage kept as a table, each name once: later files of a name are left out.

    Only names are compared, so contents are shuffled only if very many files land at once.
    """
    spark = files.sparkSession
    landing = files.select("file_name", "last_modified", "body").withColumn("__row", F.monotonically_increasing_id())
    there = read_if_there(spark, stage_path, STAGE_TABLE_SCHEMA).select("file_name")
    first = landing.groupBy("file_name").agg(F.min("__row").alias("__row")).join(there, "file_name", "left_anti")
    new = landing.join(broadcast_if_small(first.select("__row")), "__row", "left_semi")
    new.drop("__row").write.mode("append").parquet(stage_path)


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    typed_path: str,
    rejects_path: str,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Write one batch of staged files to the typed and rejects tables; return its typed rows."""
    spark = batch.sparkSession
    load_time = clock or dt.datetime.now(dt.timezone.utc)
    parsed = staging.parsed_files(batch.select(*staging.STAGE_COLUMNS)).drop("texts").persist()
    try:
        records = staging.file_records(parsed).drop("last_modified")
        typed = staging.typed_records(records, F.lit(load_time).cast("timestamp"))
        write_batch(typed, typed_path, BATCH_COLUMN, batch_id)
        write_batch(staging.rejected_files(parsed), rejects_path, BATCH_COLUMN, batch_id)
        write_batch(parsed.select("file_name"), f"{typed_path}-files", BATCH_COLUMN, batch_id)
    finally:
        parsed.unpersist()
    return read_batches(spark, typed_path, BATCH_COLUMN).where(F.col(BATCH_COLUMN) == F.lit(batch_id)).drop(BATCH_COLUMN)


class FileIngest:
    """A pausable, resumable ingest of a stage directory into the typed table.

    ``after_batch(typed_rows, batch_id)`` runs after a batch's rows are
    written, for example to merge them onward; it shares the batch's
    checkpoint, so a replayed batch is handed over again.
    """

    def __init__(
        self,
        spark: SparkSession,
        stage_path: str,
        typed_path: str,
        rejects_path: str,
        checkpoint_path: str,
        max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
        max_file_age: str = DEFAULT_MAX_FILE_AGE,
        after_batch: Callable[[DataFrame, int], None] | None = None,
        name: str | None = None,
        as_table: bool = False,
    ):
        self.spark = spark
        self.stage_path = stage_path
        self.typed_path = typed_path
        self.rejects_path = rejects_path
        self.checkpoint_path = checkpoint_path
        self.max_files_per_trigger = max_files_per_trigger
        self.max_file_age = max_file_age
        self.after_batch = after_batch
        self.name = name
        self.as_table = as_table
        self.query: StreamingQuery | None = None
        self.in_flight = 0

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.in_flight = batch.select("file_name").count()
        typed = ingest_batch(batch, batch_id, self.typed_path, self.rejects_path)
        if self.after_batch is not None:
            self.after_batch(typed, batch_id)
        self.in_flight = 0

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start (or resume) the ingest; ``available_now`` drains what has landed, then stops."""
        writer = (
            file_stream(self.spark, self.stage_path, self.max_files_per_trigger, self.max_file_age, self.as_table)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint_path)
        )
        if self.name:
            writer = writer.queryName(self.name)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        self.query = writer.start()
        return self.query

    def run_available(self) -> None:
        """Ingest every file that has landed, then stop (a paused ingest afterwards)."""
        self.start(available_now=True).awaitTermination()
        self._raise_failure()

    def pause(self) -> None:
        """Stop the running query; progress stays in the checkpoint."""
        if self.query is not None and self.query.isActive:
            self.query.stop()

    def _raise_failure(self) -> None:
        if self.query is not None and self.query.exception() is not None:
            raise RuntimeError(f"file ingest failed: {self.query.exception()}")

    def typed_rows(self) -> DataFrame:
        """The typed table in its seven columns."""
        return read_batches(self.spark, self.typed_path, BATCH_COLUMN).select(*TYPED_COLUMNS)

    def status(self) -> DataFrame:
        """One row describing the ingest: state, files landed, ingested, rejected, queued, in flight, last ingest and error."""
        return ingest_status(
            self.spark, self.stage_path, self.typed_path, self.rejects_path, self.query, self.in_flight, self.as_table
        )


def ingest_status(
    spark: SparkSession,
    stage_path: str,
    typed_path: str,
    rejects_path: str,
    query: StreamingQuery | None = None,
    in_flight: int = 0,
    as_table: bool = False,
) -> DataFrame:
    """Live state of a file ingest, from the stage listing, its output tables and the query.

    One row: ``state`` (running, paused, or failed with the stream's error
    as ``last_error``), files landed, ingested, rejected,
    queued (landed but not yet processed) and ``in_flight`` (in the batch
    being processed, while the query runs), the last batch id and load time, and the last rejection.
    """
    running = query is not None and query.isActive
    failure = None if query is None or running else query.exception()
    stage = spark.read.parquet(stage_path) if as_table else staging.read_stage(spark, stage_path)
    landed = stage.select("file_name").distinct()
    typed = _finished(spark, typed_path, "log_file_name string, load_ltz timestamp, ingest_batch bigint")
    rejects = _finished(
        spark, rejects_path, "file_name string, last_modified timestamp, reason string, ingest_batch bigint"
    )
    ingested = typed.select(F.col("log_file_name").alias("file_name")).distinct()
    rejected = rejects.select("file_name").distinct()
    processed = _finished(spark, f"{typed_path}-files", "file_name string, ingest_batch bigint").select("file_name")
    queued = landed.join(processed.distinct(), "file_name", "left_anti")
    last = typed.agg(F.max("ingest_batch").alias("b"), F.max("load_ltz").alias("t")).first()
    error = (
        rejects.orderBy(F.col("ingest_batch").desc(), "file_name")
        .select(F.concat_ws(": ", "file_name", "reason").alias("e"))
        .first()
    )
    state = "running" if running else ("failed" if failure is not None else "paused")
    last_error = str(failure) if failure is not None else (error["e"] if error else None)
    row = (
        state,
        landed.count(),
        ingested.count(),
        rejected.count(),
        queued.count(),
        in_flight if running else 0,
        last["b"],
        last["t"],
        last_error,
    )
    schema = (
        "state string, files_landed bigint, files_ingested bigint, files_rejected bigint, files_queued bigint, "
        "files_in_flight bigint, last_batch bigint, last_ingest timestamp, last_error string"
    )
    return spark.createDataFrame([row], schema)


def _finished(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Finished batches of the table at ``path``, or no rows before the first."""
    if read_if_there(spark, f"{path}-commits", "batch bigint").isEmpty():
        return spark.createDataFrame([], schema)
    return read_batches(spark, path, BATCH_COLUMN)
