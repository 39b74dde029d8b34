"""Enrichment: where and at what local time each event happened.

An event row (from the current-feed view or the typed table) is located by
its address, given its zone's wall-clock time, weekday and time-of-day label,
and shaped into the enriched table's eleven columns.  Batch and streaming
inputs share :func:`enrich`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embertrail.functions.ip import BUCKET_BITS
from embertrail.functions.localtime import day_name, hour_of_day, time_of_day_lookup, to_local_time
from embertrail.operators.geo import locate, with_coverage
from embertrail.operators.nearest import nearest_in_time
from embertrail.operators.sizing import DEFAULT_BROADCAST_MAX_ROWS
from embertrail.operators.views import computed_once

_LOCAL = "__local_time"
_HOUR = "__hour"


def geo_range_join(view: DataFrame, locations: DataFrame, **kw) -> DataFrame:
    """View rows paired with each containing range: city, region, country, timezone added."""
    return locate(view, locations, **kw).drop("__ip_int")


def geo_bucketed_range_join(view: DataFrame, locations: DataFrame, **kw) -> DataFrame:
    """Located view rows with the event's local time in the range's zone."""
    located = locate(view, locations, **kw)
    return located.select(
        "ip_address",
        "user_login",
        "user_event",
        "datetime_iso8601",
        "city",
        "region",
        "country",
        "timezone",
        to_local_time(F.col("datetime_iso8601"), F.col("timezone")).alias("local_time"),
    )


def label_time_of_day(rows: DataFrame, local_col: str, tod: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``hour`` of ``local_col`` and its ``tod_name`` from the 24-row lookup.

    The lookup has a fixed 24 rows, so it is always broadcast.  With ``how``
    as ``left``, rows without a local time stay.
    """
    with_hour = rows.withColumn(_HOUR, hour_of_day(F.col(local_col)))
    lookup = F.broadcast(tod.select(F.col("hour").alias("__tod_hour"), "tod_name"))
    return with_hour.join(lookup, with_hour[_HOUR] == lookup["__tod_hour"], how).drop("__tod_hour")


def time_of_day_join(located_with_local: DataFrame, tod: DataFrame) -> DataFrame:
    """Label located rows that have a local time with their hour and time-of-day name."""
    rows = located_with_local.where(F.col("local_time").isNotNull())
    labelled = label_time_of_day(rows, "local_time", tod)
    return labelled.select(
        "ip_address",
        "user_login",
        "user_event",
        "datetime_iso8601",
        "timezone",
        "local_time",
        F.col(_HOUR).alias("hour"),
        "tod_name",
    )


def enrich(
    events: DataFrame,
    locations: DataFrame,
    tod: DataFrame | None = None,
    bucket_bits: int = BUCKET_BITS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Enrich event rows into the eleven columns of the enriched table.

    ``events`` needs ``ip_address``, ``user_login``, ``user_event`` and
    ``datetime_iso8601`` (UTC wall clock).  Rows without a valid address, a
    time, a containing range or a zone give no row; overlapping ranges give
    one row each.  Weekday and label follow local time.
    """
    if tod is None:
        tod = time_of_day_lookup(events.sparkSession)
    timed = events.select("ip_address", "user_login", "user_event", "datetime_iso8601").where(
        F.col("datetime_iso8601").isNotNull()
    )
    located = locate(
        timed,
        locations,
        bucket_bits=bucket_bits,
        broadcast_max_rows=broadcast_max_rows,
    ).where(F.col("timezone").isNotNull())
    local = computed_once(located, **{_LOCAL: to_local_time(F.col("datetime_iso8601"), F.col("timezone"))})
    labelled = label_time_of_day(local, _LOCAL, tod)
    return labelled.select(
        F.col("ip_address"),
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        F.col("city"),
        F.col("region"),
        F.col("country"),
        F.col("timezone").alias("gamer_ltz_name"),
        F.col(_LOCAL).alias("game_event_ltz"),
        day_name(F.col(_LOCAL)).alias("dow_name"),
        F.col("tod_name"),
    )


def locate_by_gamer(events: DataFrame, enriched: DataFrame, work_dir: str, tod: DataFrame | None = None) -> DataFrame:
    """Place events without an address where their gamer was at the nearest enriched event.

    ``events`` has ``gamer_name``, ``game_event_name`` and ``game_event_utc``;
    every row stays.  ``evidence_utc`` is the time of the enriched event, which
    may lie before or after at any distance.  Of equally near ones the earlier
    counts, then the first by zone, country, region and city, nulls last.
    Local time, weekday and label are those of the event itself in that zone.
    """
    places = ("gamer_ltz_name", "country", "region", "city")
    ranked = [part for c in places for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    evidence = enriched.select("gamer_name", "game_event_utc", F.struct(*ranked).alias("value"))
    found = nearest_in_time(events, evidence, "gamer_name", "game_event_utc", f"{work_dir}/instants")
    placed = events.join(found, ["gamer_name", "game_event_utc"], "left").select(
        "gamer_name",
        "game_event_name",
        "game_event_utc",
        F.col("nearest.at").alias("evidence_utc"),
        *(F.col(f"nearest.value.{c}").alias(c) for c in ("city", "region", "country", "gamer_ltz_name")),
    )
    local = placed.withColumn("game_event_ltz", to_local_time(F.col("game_event_utc"), F.col("gamer_ltz_name")))
    labelled = label_time_of_day(local, "game_event_ltz", tod or time_of_day_lookup(events.sparkSession), "left")
    return labelled.select(*local.columns, day_name(F.col("game_event_ltz")).alias("dow_name"), "tod_name")


def unlocated_events(view: DataFrame, locations: DataFrame, **kw) -> DataFrame:
    """View rows that enrichment drops, each with the first reason that applies.

    Reasons, in order: ``no_time``, ``no_address``, ``bad_address``,
    ``no_range`` (no range contains the address) and ``no_zone`` (every
    containing range lacks a zone).  One pass: each row meets the range
    table's coverage map at most once, so repeated rows stay repeated.
    """
    rows = view.select("user_login", "user_event", "datetime_iso8601", "ip_address")
    covered = with_coverage(rows, locations, **kw)
    reason = (
        F.when(F.col("datetime_iso8601").isNull(), "no_time")
        .when(F.col("ip_address").isNull(), "no_address")
        .when(F.col("__ip_int").isNull(), "bad_address")
        .when(F.col("ranges") == 0, "no_range")
        .when(F.col("zoned_ranges") == 0, "no_zone")
    )
    return covered.select(*rows.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def with_enriched_count(events: DataFrame, locations: DataFrame, **kw) -> DataFrame:
    """Events with ``enriched_rows``: how many rows :func:`enrich` makes of each.

    That is the number of zoned ranges containing a valid address when the
    time is set, else 0 - counted from the coverage map without running the
    enrichment itself.
    """
    covered = with_coverage(events, locations, **kw)
    count = F.when(F.col("datetime_iso8601").isNotNull(), F.coalesce(F.col("zoned_ranges"), F.lit(0))).otherwise(0)
    return covered.select(*events.columns, count.cast("bigint").alias("enriched_rows"))
