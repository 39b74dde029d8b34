"""A consumer's offset, kept as an append-only log in the shared folder.

Each advance appends one row; the offset is the greatest row.  Nothing is
ever overwritten, and a crash mid-append leaves the previous offset valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def read_offset(spark: SparkSession, path: str, default: dt.datetime) -> dt.datetime:
    """The stored offset instant, or ``default`` when none was stored yet."""
    try:
        latest = spark.read.parquet(path).agg(F.max("offset").alias("offset")).first()["offset"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return default
    return default if latest is None else as_utc(latest)


def as_utc(value: dt.datetime) -> dt.datetime:
    """A collected instant as an aware UTC datetime (collected instants come back in local time)."""
    return value.astimezone(dt.timezone.utc)


def write_offset(spark: SparkSession, path: str, value: dt.datetime) -> None:
    """Record ``value`` as the consumer's new offset."""
    spark.createDataFrame([(value,)], "offset timestamp").coalesce(1).write.mode("append").parquet(path)
