"""Jobs that locate events: address columns, range lookups and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.ip import ip_to_int as ip_int_column
from embertrail.functions.ip import ip_to_join_key as join_key_column
from embertrail.functions.ip import parse_ip
from embertrail.functions.localtime import time_of_day_lookup
from embertrail.operators import enrich as enrichment
from embertrail.operators import geo
from embertrail.plans.raw_logs import VARIANT_PROJECT_SQL, VIEW_LOGS_CURRENT_SQL, current_view, variant_project
from embertrail.sources.tables import LOCATIONS_TABLE, read_table, write_table
from embertrail.workspace import new_run_dir

# Looked up unless another address is given.
PROBE_ADDRESS = "100.41.16.160"


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address-range table of ``tables_dir``."""
    return read_table(spark, tables_dir, LOCATIONS_TABLE)


def _distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_view(spark, tables_dir).where(F.col("ip_address").isNotNull()).select("ip_address").distinct()


def parse_ip_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct address text of the current feed with its parsed record (NULL if invalid)."""
    return _distinct_addresses(spark, tables_dir).select("ip_address", parse_ip(F.col("ip_address")).alias("parsed"))


def ip_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct address text of the current feed with its integer (NULL if invalid)."""
    return _distinct_addresses(spark, tables_dir).select("ip_address", ip_int_column(F.col("ip_address")).alias("ip_int"))


def ip_to_join_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid address integer of the current feed with its /16 join key."""
    ints = (
        current_view(spark, tables_dir)
        .select(ip_int_column(F.col("ip_address")).alias("ip_int"))
        .where(F.col("ip_int").isNotNull())
        .distinct()
    )
    return ints.select("ip_int", join_key_column(F.col("ip_int")).alias("join_key"))


def ip_point_lookup(spark: SparkSession, tables_dir: str, address: str = PROBE_ADDRESS) -> DataFrame:
    """Ranges containing one address."""
    return geo.point_lookup(locations(spark, tables_dir), address)


def geo_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-feed rows with the place and zone of every range containing their address."""
    return enrichment.geo_range_join(current_view(spark, tables_dir), locations(spark, tables_dir))


def geo_bucketed_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located current-feed rows with the event's local time."""
    return enrichment.geo_bucketed_range_join(current_view(spark, tables_dir), locations(spark, tables_dir))


def time_of_day_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows with a local time, labelled with its hour and time-of-day name."""
    located = enrichment.geo_bucketed_range_join(current_view(spark, tables_dir), locations(spark, tables_dir))
    return enrichment.time_of_day_join(located, time_of_day_lookup(spark))


def enrich_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship enrichment of the current feed into the enriched table's columns."""
    return enrichment.enrich(current_view(spark, tables_dir), locations(spark, tables_dir), time_of_day_lookup(spark))


def unlocated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-feed rows enrichment drops, with the reason."""
    return enrichment.unlocated_events(current_view(spark, tables_dir), locations(spark, tables_dir))


def locate_legacy_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recover the old feed's events, which carry no address, as a table of their own.

    Each is placed where its gamer was at the nearest event of the current feed.
    """
    work = work_dir or new_run_dir(spark, "locate_legacy_events")
    legacy = variant_project(spark, tables_dir).where("agent IS NOT NULL AND ip_address IS NULL").select(
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
    )
    recovered = enrichment.locate_by_gamer(legacy, enrich_logs(spark, tables_dir), work)
    write_table(recovered, f"{work}/recovered_events")
    return spark.read.parquet(f"{work}/recovered_events")


def overlapping_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of ranges sharing at least one address."""
    return geo.overlapping_ranges(locations(spark, tables_dir))


def ranges_crossing_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges spanning more than one /16 bucket."""
    return geo.ranges_crossing_buckets(locations(spark, tables_dir))


# --- DuckDB SQL stating each job's result, over views named as the tables ---

_OCTET_SQL = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"

# Dotted IPv4 text to integer, NULL unless valid.
IP_INT_SQL = (
    "CASE WHEN regexp_full_match({a}, '" + _OCTET_SQL + "\\." + _OCTET_SQL + "\\." + _OCTET_SQL + "\\." + _OCTET_SQL + "') "
    "THEN CAST(split_part({a}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({a}, '.', 2) AS BIGINT) * 65536 "
    "+ CAST(split_part({a}, '.', 3) AS BIGINT) * 256 + CAST(split_part({a}, '.', 4) AS BIGINT) END"
)

# Distinct address texts of the current feed with their integer.
IP_TO_INT_SQL = f"""
SELECT ip_address, {IP_INT_SQL.format(a='ip_address')} AS ip_int
FROM (SELECT DISTINCT ip_address FROM ({VIEW_LOGS_CURRENT_SQL}) WHERE ip_address IS NOT NULL)
"""

# Distinct valid address integers with their /16 join key.
IP_TO_JOIN_KEY_SQL = f"""
SELECT ip_int, ip_int - ip_int % 65536 AS join_key FROM (
  SELECT DISTINCT {IP_INT_SQL.format(a='ip_address')} AS ip_int FROM ({VIEW_LOGS_CURRENT_SQL})
) WHERE ip_int IS NOT NULL
"""

# Distinct address texts with the parsed record.
PARSE_IP_COLUMN_SQL = f"""
SELECT ip_address,
       CASE WHEN n IS NOT NULL THEN {{'host': ip_address, 'family': 4, 'ipv4': n}} END AS parsed
FROM (SELECT ip_address, {IP_INT_SQL.format(a='ip_address')} AS n
      FROM (SELECT DISTINCT ip_address FROM ({VIEW_LOGS_CURRENT_SQL}) WHERE ip_address IS NOT NULL))
"""

# Ranges containing 100.41.16.160 (1680412832).
IP_POINT_LOOKUP_SQL = """
SELECT start_ip, end_ip, start_ip_int, end_ip_int, city, region, country, timezone
FROM ip_locations WHERE 1680412832 BETWEEN start_ip_int AND end_ip_int
"""

_LOCATED_SQL = f"""
SELECT v.*, l.city, l.region, l.country, l.timezone
FROM (SELECT *, {IP_INT_SQL.format(a='ip_address')} AS n FROM ({VIEW_LOGS_CURRENT_SQL})) v
JOIN ip_locations l ON v.n BETWEEN l.start_ip_int AND l.end_ip_int
"""

# View rows paired with every containing range.
GEO_RANGE_JOIN_SQL = f"""
SELECT user_event, user_login, datetime_iso8601, ip_address, raw_log, city, region, country, timezone
FROM ({_LOCATED_SQL})
"""

# Located rows with the local time in the range's zone.
GEO_BUCKETED_RANGE_JOIN_SQL = f"""
SELECT ip_address, user_login, user_event, datetime_iso8601, city, region, country, timezone,
       timezone(timezone, timezone('UTC', datetime_iso8601)) AS local_time
FROM ({_LOCATED_SQL})
"""

# Hour label of each local hour.
TIME_OF_DAY_CASE_SQL = (
    "CASE WHEN {h} < 3 THEN 'Late at night' WHEN {h} < 6 THEN 'Toward morning' WHEN {h} < 9 THEN 'Early morning' "
    "WHEN {h} < 11 THEN 'Mid-morning' WHEN {h} < 13 THEN 'Late morning' WHEN {h} < 15 THEN 'Early afternoon' "
    "WHEN {h} < 17 THEN 'Mid-afternoon' WHEN {h} < 19 THEN 'Late afternoon' WHEN {h} < 21 THEN 'Early evening' "
    "ELSE 'Late evening' END"
)

# Located rows with a local time, with hour and label.
TIME_OF_DAY_JOIN_SQL = f"""
SELECT ip_address, user_login, user_event, datetime_iso8601, timezone, local_time,
       CAST(hour(local_time) AS INTEGER) AS hour, {TIME_OF_DAY_CASE_SQL.format(h='hour(local_time)')} AS tod_name
FROM ({GEO_BUCKETED_RANGE_JOIN_SQL}) WHERE local_time IS NOT NULL
"""

# The flagship enrichment.
ENRICH_LOGS_SQL = f"""
SELECT ip_address, user_login AS gamer_name, user_event AS game_event_name, datetime_iso8601 AS game_event_utc,
       city, region, country, timezone AS gamer_ltz_name, local_time AS game_event_ltz,
       strftime(local_time, '%a') AS dow_name, {TIME_OF_DAY_CASE_SQL.format(h='hour(local_time)')} AS tod_name
FROM ({GEO_BUCKETED_RANGE_JOIN_SQL}) WHERE local_time IS NOT NULL
"""

# Legacy records without an address, each with the place of its gamer's nearest enriched event.
LOCATE_LEGACY_EVENTS_SQL = f"""
WITH legacy AS (
  SELECT user_login AS gamer_name, user_event AS game_event_name, datetime_iso8601 AS game_event_utc
  FROM ({VARIANT_PROJECT_SQL}) WHERE agent IS NOT NULL AND ip_address IS NULL
), known AS MATERIALIZED (
  SELECT DISTINCT gamer_name, game_event_utc AS evidence_utc, city, region, country, gamer_ltz_name FROM ({ENRICH_LOGS_SQL})
), placed AS (
  SELECT l.game_event_utc, k.* FROM (SELECT DISTINCT gamer_name, game_event_utc FROM legacy) l JOIN known k USING (gamer_name)
  WHERE l.game_event_utc IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY gamer_name, l.game_event_utc
    ORDER BY abs(epoch_us(l.game_event_utc) - epoch_us(evidence_utc)), evidence_utc,
             gamer_ltz_name NULLS LAST, country NULLS LAST, region NULLS LAST, city NULLS LAST) = 1
), timed AS (
  SELECT l.*, evidence_utc, city, region, country, gamer_ltz_name,
         timezone(gamer_ltz_name, timezone('UTC', game_event_utc)) AS game_event_ltz
  FROM legacy l LEFT JOIN placed p USING (gamer_name, game_event_utc)
)
SELECT *, strftime(game_event_ltz, '%a') AS dow_name,
       CASE WHEN game_event_ltz IS NOT NULL THEN {TIME_OF_DAY_CASE_SQL.format(h='hour(game_event_ltz)')} END AS tod_name
FROM timed
"""

# View rows enrichment drops, with the first reason.
UNLOCATED_EVENTS_SQL = f"""
SELECT user_login, user_event, datetime_iso8601, ip_address,
  CASE WHEN datetime_iso8601 IS NULL THEN 'no_time'
       WHEN ip_address IS NULL THEN 'no_address'
       WHEN n IS NULL THEN 'bad_address'
       WHEN NOT EXISTS (SELECT 1 FROM ip_locations l WHERE v.n BETWEEN l.start_ip_int AND l.end_ip_int) THEN 'no_range'
       ELSE 'no_zone' END AS reason
FROM (SELECT *, {IP_INT_SQL.format(a='ip_address')} AS n FROM ({VIEW_LOGS_CURRENT_SQL})) v
WHERE datetime_iso8601 IS NULL OR n IS NULL OR NOT EXISTS (
  SELECT 1 FROM ip_locations l WHERE v.n BETWEEN l.start_ip_int AND l.end_ip_int AND l.timezone IS NOT NULL)
"""

# Overlapping range pairs, each once.
OVERLAPPING_RANGES_SQL = """
WITH r AS (SELECT start_ip_int AS s, end_ip_int AS e, row_number() OVER (ORDER BY start_ip_int, end_ip_int, city, region, country, timezone, start_ip, end_ip, join_key) AS id FROM ip_locations)
SELECT a.s AS a_start_ip_int, a.e AS a_end_ip_int, b.s AS b_start_ip_int, b.e AS b_end_ip_int,
       least(a.e, b.e) - greatest(a.s, b.s) + 1 AS overlap_size
FROM r a JOIN r b ON a.id < b.id AND a.s <= b.e AND b.s <= a.e
"""

# Ranges spanning more than one /16 bucket.
RANGES_CROSSING_BUCKETS_SQL = """
SELECT start_ip_int, end_ip_int, join_key, end_ip_int // 65536 - start_ip_int // 65536 + 1 AS buckets,
       join_key = start_ip_int - start_ip_int % 65536 AS key_ok
FROM ip_locations WHERE start_ip_int // 65536 <> end_ip_int // 65536
"""
