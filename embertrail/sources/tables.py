"""Named Parquet tables in a directory, and the writes jobs make to them.

A tables directory holds one ``<name>.parquet`` (file or folder) per table.
Tables are plain Parquet.  Jobs never overwrite or delete an existing path:
a changed table is written as a new table.  Tables that grow by batches keep
each attempt at a batch in a folder of its own and a log of the attempts that
finished; readers take those only, so a crash leaves nothing to clean up.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLE = "game_logs"
STAGED_FILES_TABLE = "log_files"
LOAD_HISTORY_TABLE = "load_history"
LOCATIONS_TABLE = "ip_locations"
ENHANCED_TABLE = "logs_enhanced"
FEED_TABLE = "feed_logs"

LOG_TABLES = (RAW_TABLE, STAGED_FILES_TABLE, LOAD_HISTORY_TABLE, LOCATIONS_TABLE, ENHANCED_TABLE)

# Columns of the enriched table, in table order.
ENHANCED_COLUMNS = (
    "ip_address",
    "gamer_name",
    "game_event_name",
    "game_event_utc",
    "city",
    "region",
    "country",
    "gamer_ltz_name",
    "game_event_ltz",
    "dow_name",
    "tod_name",
)

# Logical key of an enriched event; not enforced by storage.
EVENT_KEY = ("gamer_name", "game_event_utc", "game_event_name")


def clustered_by_event_time(df: DataFrame) -> DataFrame:
    """Sort rows by event time within each partition before writing (no shuffle).

    Parquet then keeps tight event-time ranges per row group, so merges that
    probe a batch's time range skip most of the table.
    """
    return df.sortWithinPartitions("game_event_utc")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path`` (create, append or overwrite)."""
    df.write.mode(mode).parquet(path)


def copy_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the table at ``source`` to a new table at ``target`` and return a reader of it.

    Later changes to the source do not reach the copy (a snapshot).
    """
    spark.read.parquet(source).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder whose first write is still going on holds no file to take the columns from.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def batch_log(spark: SparkSession, root: str) -> DataFrame:
    """Finished batches of the table at ``root``: batch, attempt and the consumer's offset after it."""
    return read_if_there(spark, f"{root}-commits", "batch bigint, attempt string, offset timestamp")


def next_batch(spark: SparkSession, root: str) -> int:
    """A batch id above all finished ones."""
    return (batch_log(spark, root).agg(F.max("batch")).first()[0] or 0) + 1


def write_batch(df: DataFrame, root: str, column: str, batch_id: int, offset: dt.datetime | None = None) -> bool:
    """Add ``df`` to the table at ``root`` as batch ``batch_id``, unless that batch is there.

    The attempt counts from the moment its row is in the log; ``offset`` is
    stored in the same row, so data and progress cannot part.  Returns True
    when this call added the batch.  One writer per table.
    """
    return write_together({root: df}, root, column, batch_id, offset)


def write_together(
    frames: dict[str, DataFrame], log: str, column: str, batch_id: int, offset: dt.datetime | None = None
) -> bool:
    """Add each frame to the table at its path as one batch: all of them count, or none.

    ``log`` is the table whose log tells of the batch; :func:`read_batches`
    takes it for the other tables.
    """
    spark = next(iter(frames.values())).sparkSession
    if not batch_log(spark, log).where(F.col("batch") == F.lit(batch_id)).isEmpty():
        return False
    attempt = f"a{uuid.uuid4().hex}"
    for root, df in frames.items():
        df.write.parquet(f"{root}/{column}={batch_id}/attempt={attempt}")
    _log_batch(spark, log, batch_id, attempt, offset)
    return True


def _log_batch(spark: SparkSession, log: str, batch_id: int, attempt: str, offset: dt.datetime | None) -> None:
    row = spark.createDataFrame([(batch_id, attempt, offset)], "batch bigint, attempt string, offset timestamp")
    row.coalesce(1).write.mode("append").parquet(f"{log}-commits")


def read_batches(spark: SparkSession, root: str, column: str, log: str | None = None) -> DataFrame:
    """Rows of all finished batches of the table at ``root``, with their batch in ``column``."""
    finished = batch_log(spark, log or root).select(F.col("batch").alias(column), "attempt")
    return spark.read.parquet(root).join(finished, [column, "attempt"], "left_semi").drop("attempt")


def empty_table_like(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Create an empty table at ``target`` with the columns and types of the table at ``source``."""
    schema = spark.read.parquet(source).schema
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
