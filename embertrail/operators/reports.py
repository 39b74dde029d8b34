"""Reports over the enriched and raw log tables.

Distinct-gamer counts are computed in two aggregation steps - first per
(group, gamer), then per group - so a gamer who holds a large share of all
rows is collapsed map-side before any shuffle, and no ``Expand`` doubles the
rows as a mixed distinct/non-distinct aggregate would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embertrail.functions.localtime import to_local_time
from embertrail.sources.tables import ENHANCED_COLUMNS, EVENT_KEY

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
APPROX_RSD = 0.01


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and its row count, repeats and all-null rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def events_and_gamers(df: DataFrame, keys: Sequence[str], gamer: str = "gamer_name") -> DataFrame:
    """Per ``keys`` group: ``events`` (rows) and ``gamers`` (distinct non-null ``gamer``)."""
    per_gamer = df.groupBy(*keys, gamer).agg(F.count(F.lit(1)).alias("__rows"))
    return per_gamer.groupBy(*keys).agg(
        F.sum("__rows").cast("bigint").alias("events"),
        F.count(gamer).cast("bigint").alias("gamers"),
    )


def events_by_time_of_day(enhanced: DataFrame) -> DataFrame:
    """Events and distinct gamers per (dow_name, tod_name)."""
    return events_and_gamers(enhanced, ["dow_name", "tod_name"]).select("dow_name", "tod_name", "events", "gamers")


def events_by_location(enhanced: DataFrame) -> DataFrame:
    """Events and distinct gamers per (country, region, city), NULL a group of its own."""
    return events_and_gamers(enhanced, ["country", "region", "city"]).select(
        "country", "region", "city", "events", "gamers"
    )


def daily_active_gamers_by_zone(enhanced: DataFrame) -> DataFrame:
    """Distinct gamers and events per (zone, local calendar day).

    The local day is taken from ``game_event_ltz`` when set, otherwise from
    the UTC time converted to the row's zone.
    """
    local = F.coalesce(
        F.col("game_event_ltz"), to_local_time(F.col("game_event_utc"), F.col("gamer_ltz_name"))
    )
    dated = enhanced.select("gamer_ltz_name", F.to_date(local).alias("local_date"), "gamer_name")
    return events_and_gamers(dated, ["gamer_ltz_name", "local_date"]).select(
        "gamer_ltz_name", "local_date", "gamers", "events"
    )


def approx_distinct_gamers(enhanced: DataFrame, keys: Sequence, names: Sequence[str], rsd: float = APPROX_RSD) -> DataFrame:
    """Sketch-based distinct non-null gamer count per group, as double."""
    grouped = enhanced.groupBy(*[k.alias(n) for k, n in zip(keys, names)])
    return grouped.agg(F.approx_count_distinct("gamer_name", rsd).cast("double").alias("gamers_estimate"))


def approx_distinct_gamers_by_country(enhanced: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct gamers per country (NULL a group of its own)."""
    return approx_distinct_gamers(enhanced, [F.col("country")], ["country"], rsd)


def approx_daily_active_gamers(enhanced: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct gamers per UTC calendar day."""
    return approx_distinct_gamers(enhanced, [F.to_date("game_event_utc")], ["event_date"], rsd)


def gamer_activity_summary(enhanced: DataFrame) -> DataFrame:
    """Per gamer: events, first and last UTC time, distinct zones, most frequent label.

    ``top_tod`` is the label with the most rows; ties go to the label first in
    code-point order.  Both halves are aggregated by gamer, so their join
    reuses that partitioning.
    """
    named = enhanced.where(F.col("gamer_name").isNotNull())
    per_label = named.groupBy("gamer_name", "tod_name").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("game_event_utc").alias("__first"),
        F.max("game_event_utc").alias("__last"),
    )
    activity = per_label.groupBy("gamer_name").agg(
        F.sum("__rows").cast("bigint").alias("events"),
        F.min("__first").alias("first_utc"),
        F.max("__last").alias("last_utc"),
        F.min_by("tod_name", F.struct(-F.col("__rows"), F.col("tod_name"))).alias("top_tod"),
    )
    zones = (
        named.select("gamer_name", "gamer_ltz_name")
        .distinct()
        .groupBy("gamer_name")
        .agg(F.count("gamer_ltz_name").cast("bigint").alias("zones"))
    )
    return activity.join(zones, "gamer_name").select("gamer_name", "events", "first_utc", "last_utc", "zones", "top_tod")


def gamers_in_many_zones(enhanced: DataFrame, min_zones: int = 2) -> DataFrame:
    """Gamers seen in at least ``min_zones`` distinct zones, with the sorted zone list.

    The per-gamer list is bounded by the number of time zones, not by rows.
    """
    pairs = enhanced.where(F.col("gamer_name").isNotNull() & F.col("gamer_ltz_name").isNotNull()).select(
        "gamer_name", "gamer_ltz_name"
    ).distinct()
    grouped = pairs.groupBy("gamer_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("zone_count"),
        F.array_sort(F.collect_list("gamer_ltz_name")).alias("zones"),
    )
    return grouped.where(F.col("zone_count") >= min_zones)


def duplicate_event_keys(view: DataFrame) -> DataFrame:
    """Event keys (login, time, event; all set) held by two or more view rows."""
    keys = ["user_login", "datetime_iso8601", "user_event"]
    complete = view.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull() & F.col("user_event").isNotNull())
    per_address = complete.groupBy(*keys, "ip_address").agg(F.count(F.lit(1)).alias("__rows"))
    per_key = per_address.groupBy(*keys).agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.count("ip_address").cast("bigint").alias("addresses"),
    )
    return per_key.where(F.col("rows") >= 2)


def view_event_keys(view: DataFrame) -> DataFrame:
    """Distinct event keys of view rows, named as in the enriched table."""
    return view.select(
        F.col("user_login").alias("gamer_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        F.col("user_event").alias("game_event_name"),
    ).distinct()


def orphan_enhanced_rows(enhanced: DataFrame, view: DataFrame) -> DataFrame:
    """Enriched rows whose key no view row holds (plain equality: NULL parts never match)."""
    return enhanced.join(view_event_keys(view), list(EVENT_KEY), "left_anti").select(*ENHANCED_COLUMNS)
