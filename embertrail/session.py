"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "embertrail",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with adaptive execution on and the clock pinned to UTC.

    Event times are zoneless UTC wall clocks (``timestamp_ntz``); pinning the
    session zone keeps the few zoned instants (file times, load stamps)
    printed the same way everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if listing not in conf:
        # File sources list explicit paths with one task per path up to this
        # cap; tie it to the cluster's cores instead of a fixed 10,000.
        spark.conf.set(listing, str(max(8, 2 * spark.sparkContext.defaultParallelism)))
    return spark
