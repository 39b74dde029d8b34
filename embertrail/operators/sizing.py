"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: about 100 bytes each, so at most ~200 MB.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check stays cheap for a
    large side, which is then left to a shuffled join (with adaptive skew
    handling) instead.
    """
    if max_rows <= 0:
        return df
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer.

    Parsing JSON is CPU-bound; a table stored as a few large row groups would
    otherwise be parsed by a few tasks.  Large inputs already split into many
    partitions and pass through untouched, so no shuffle is added at scale.
    Streaming inputs are left as their source splits them.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
