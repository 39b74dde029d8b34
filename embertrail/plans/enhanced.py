"""Jobs over the enriched table: reads, reports, local time, and table changes.

Jobs that change the enriched table write their result under a fresh run
directory in the shared folder (``spark.checkpoint.dir``), so the given
table is never modified, and return the changed table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.localtime import DEMO_ZONES, day_name as dow_column, hour_of_day as hour_column
from embertrail.functions.localtime import instant_in_zone, time_of_day_lookup, to_local_time as local_column
from embertrail.operators import merge, reports
from embertrail.operators.enrich import enrich
from embertrail.operators.geo import rows_unlike_ranges
from embertrail.plans.locations import ENRICH_LOGS_SQL, IP_INT_SQL
from embertrail.plans.raw_logs import PROBE_LOGIN, VIEW_LOGS_CURRENT_SQL, current_view
from embertrail.sources.tables import (
    ENHANCED_COLUMNS,
    ENHANCED_TABLE,
    LOCATIONS_TABLE,
    LOG_TABLES,
    STAGED_FILES_TABLE,
    clustered_by_event_time,
    copy_table,
    empty_table_like,
    read_table,
    table_path,
)
from embertrail.workspace import new_run_dir

# Address written by the pipeline's update check.
PROBE_NEW_IP = "updated by test merge"


def enhanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table of ``tables_dir``."""
    return read_table(spark, tables_dir, ENHANCED_TABLE)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the Parquet table at ``path`` in the catalog under ``name``.

    An earlier registration is replaced.  A table whose data the catalog
    manages is left alone, and creating one over it fails.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def _working_copy(spark: SparkSession, tables_dir: str, label: str, work_dir: str | None) -> tuple[str, str]:
    work = work_dir or new_run_dir(spark, label)
    target = f"{work}/{ENHANCED_TABLE}"
    copy_table(spark, table_path(tables_dir, ENHANCED_TABLE), target)
    return work, target


def _enrich_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(current_view(spark, tables_dir), read_table(spark, tables_dir, LOCATIONS_TABLE), time_of_day_lookup(spark))


# --- reads and reports -------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table in full."""
    return enhanced(spark, tables_dir).select(*ENHANCED_COLUMNS)


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each log table."""
    return reports.count_rows({name: read_table(spark, tables_dir, name) for name in LOG_TABLES})


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local wall-clock time of each distinct (UTC time, zone) pair."""
    pairs = enhanced(spark, tables_dir).select("game_event_utc", "gamer_ltz_name").distinct()
    return pairs.select("*", local_column(F.col("game_event_utc"), F.col("gamer_ltz_name")).alias("local_time"))


def _distinct_local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enhanced(spark, tables_dir).where(F.col("game_event_ltz").isNotNull()).select("game_event_ltz").distinct()


def day_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday of each distinct local event time."""
    return _distinct_local_times(spark, tables_dir).select("game_event_ltz", dow_column(F.col("game_event_ltz")).alias("dow"))


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour 0-23 of each distinct local event time."""
    return _distinct_local_times(spark, tables_dir).select("game_event_ltz", hour_column(F.col("game_event_ltz")).alias("hour"))


def render_in_zones(spark: SparkSession, tables_dir: str, zones: Sequence[str] = tuple(DEMO_ZONES)) -> DataFrame:
    """Each staged file's modification instant as wall clock in several zones."""
    files = read_table(spark, tables_dir, STAGED_FILES_TABLE).select("file_name", "last_modified")
    zone_list = F.array(*[F.lit(z) for z in zones])
    exploded = files.select("file_name", "last_modified", F.explode(zone_list).alias("zone"))
    return exploded.select("file_name", "zone", instant_in_zone(F.col("last_modified"), F.col("zone")).alias("local_time"))


def listagg_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time-of-day label, the distinct local hours it was given to, listed in descending order.

    Reads the enriched rows whose local time is set; a consistent table shows
    each label with exactly its hours from the lookup (``Late at night`` -> ``2,1,0``).
    """
    hours = (
        enhanced(spark, tables_dir)
        .where(F.col("game_event_ltz").isNotNull())
        .select("tod_name", hour_column(F.col("game_event_ltz")).alias("hour"))
        .distinct()
    )
    return hours.groupBy("tod_name").agg(
        F.expr("listagg(CAST(hour AS STRING), ',') WITHIN GROUP (ORDER BY hour DESC)").alias("hours")
    )


def events_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct gamers per local weekday and time-of-day label."""
    return reports.events_by_time_of_day(enhanced(spark, tables_dir))


def events_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct gamers per country, region and city."""
    return reports.events_by_location(enhanced(spark, tables_dir))


def daily_active_gamers_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct gamers and events per time zone and local calendar day."""
    return reports.daily_active_gamers_by_zone(enhanced(spark, tables_dir))


def approx_distinct_gamers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct gamers per country (HyperLogLog++, 1% standard error)."""
    return reports.approx_distinct_gamers_by_country(enhanced(spark, tables_dir))


def approx_daily_active_gamers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct gamers per UTC calendar day."""
    return reports.approx_daily_active_gamers(enhanced(spark, tables_dir))


def gamer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gamer: events, first and last event time, zones seen and most frequent label."""
    return reports.gamer_activity_summary(enhanced(spark, tables_dir))


def gamers_in_many_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gamers seen in two or more time zones, with the sorted zone list."""
    return reports.gamers_in_many_zones(enhanced(spark, tables_dir))


def duplicate_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event keys of the current feed that two or more rows share."""
    return reports.duplicate_event_keys(current_view(spark, tables_dir))


def orphan_enhanced_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows whose event is no longer in the raw logs."""
    return reports.orphan_enhanced_rows(enhanced(spark, tables_dir), current_view(spark, tables_dir))


def enhanced_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows whose stored place and zone no current range for their address gives.

    Rows enriched from an older edition of the range table show up here
    (as do rows whose address was overwritten); rows whose address is in no
    current range are left to the unlocated report.
    """
    pairs = {"city": "city", "region": "region", "country": "country", "gamer_ltz_name": "timezone"}
    return rows_unlike_ranges(enhanced(spark, tables_dir), read_table(spark, tables_dir, LOCATIONS_TABLE), pairs).select(
        *ENHANCED_COLUMNS
    )


# --- table changes -----------------------------------------------------------


def table_snapshot(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """A backup copy of the enriched table as its own table."""
    work = work_dir or new_run_dir(spark, "table_snapshot")
    return copy_table(spark, table_path(tables_dir, ENHANCED_TABLE), f"{work}/{ENHANCED_TABLE}_snapshot")


def build_enhanced_logs(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, name: str = ENHANCED_TABLE
) -> DataFrame:
    """Type, filter and enrich the raw table; write it as the enriched table and register it."""
    work = work_dir or new_run_dir(spark, "build_enhanced_logs")
    target = f"{work}/{ENHANCED_TABLE}"
    time_of_day_lookup(spark).write.mode("errorifexists").parquet(f"{work}/time_of_day_lu")
    tod = spark.read.parquet(f"{work}/time_of_day_lu")
    rows = enrich(current_view(spark, tables_dir), read_table(spark, tables_dir, LOCATIONS_TABLE), tod)
    clustered_by_event_time(rows).write.mode("errorifexists").parquet(target)
    return register_table(spark, name, target)


def append_enhanced_rerun(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the enrichment to the enriched table as a plain insert (no key check)."""
    _, target = _working_copy(spark, tables_dir, "append_enhanced_rerun", work_dir)
    columns = spark.read.parquet(target).columns
    _enrich_current(spark, tables_dir).toDF(*columns).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def truncate_reload_enhanced(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Empty the enriched table, keeping its schema, and refill it from the enrichment.

    The emptied table is a new table with the old one's columns and types;
    the old rows are never copied into it.
    """
    work = work_dir or new_run_dir(spark, "truncate_reload_enhanced")
    target = f"{work}/{ENHANCED_TABLE}"
    columns = empty_table_like(spark, table_path(tables_dir, ENHANCED_TABLE), target).columns
    clustered_by_event_time(_enrich_current(spark, tables_dir).toDF(*columns)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def merge_into_enhanced(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    insert_columns: Sequence[str] = ENHANCED_COLUMNS,
    null_safe: bool = False,
    dedupe_source: bool = False,
) -> DataFrame:
    """Insert source rows whose event key the table at ``target`` lacks; return the rows inserted."""
    new_rows = merge.rows_to_insert(source, spark.read.parquet(target), null_safe=null_safe, dedupe_source=dedupe_source)
    shaped = merge.insert_shape(new_rows, insert_columns)
    shaped.write.mode("append").parquet(target)
    return shaped


def merge_insert_missing(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    insert_columns: Sequence[str] = ENHANCED_COLUMNS,
    null_safe: bool = False,
    dedupe_source: bool = False,
) -> DataFrame:
    """Merge the enrichment into the enriched table, inserting only new event keys."""
    _, target = _working_copy(spark, tables_dir, "merge_insert_missing", work_dir)
    merge_into_enhanced(spark, _enrich_current(spark, tables_dir), target, insert_columns, null_safe, dedupe_source)
    return spark.read.parquet(target)


def _rewrite(spark: SparkSession, tables_dir: str, label: str, work_dir: str | None, change) -> DataFrame:
    """Write ``change(enriched table)`` as the job's enriched table and return it.

    The given table is only read, so the result is written once; changing a
    result is written once as a new table.
    """
    work = work_dir or new_run_dir(spark, label)
    target = f"{work}/{ENHANCED_TABLE}"
    change(enhanced(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def merge_update_matched(
    spark: SparkSession, tables_dir: str, new_ip: str = PROBE_NEW_IP, work_dir: str | None = None
) -> DataFrame:
    """Set ip_address to ``new_ip`` on enriched rows whose key matches a current-feed row."""
    keys = reports.view_event_keys(current_view(spark, tables_dir))
    return _rewrite(
        spark, tables_dir, "merge_update_matched", work_dir,
        lambda table: merge.update_matched(table, keys, "ip_address", F.lit(new_ip)),
    )


def delete_where(spark: SparkSession, tables_dir: str, name: str = PROBE_LOGIN, work_dir: str | None = None) -> DataFrame:
    """Remove the rows of one gamer from the enriched table."""
    return _rewrite(
        spark, tables_dir, "delete_where", work_dir,
        lambda table: merge.delete_where(table, F.col("gamer_name") == F.lit(name)),
    )


def dedupe_enhanced_keys(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep one row per event key in the enriched table."""
    return _rewrite(spark, tables_dir, "dedupe_enhanced_keys", work_dir, merge.dedupe_by_key)


# --- DuckDB SQL stating each job's result, over views named as the tables ---

_ENHANCED_LIST = ", ".join(ENHANCED_COLUMNS)

# The enriched table in full.
TABLE_SCAN_SQL = f"SELECT {_ENHANCED_LIST} FROM logs_enhanced"

# A snapshot holds the same rows.
TABLE_SNAPSHOT_SQL = TABLE_SCAN_SQL

# Row count of each log table.
COUNT_ROWS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LOG_TABLES)

# Local time of each distinct (UTC time, zone) pair.
TO_LOCAL_TIME_SQL = """
SELECT game_event_utc, gamer_ltz_name, timezone(gamer_ltz_name, timezone('UTC', game_event_utc)) AS local_time
FROM (SELECT DISTINCT game_event_utc, gamer_ltz_name FROM logs_enhanced)
"""

# Weekday of each distinct local time.
DAY_NAME_SQL = """
SELECT game_event_ltz, strftime(game_event_ltz, '%a') AS dow
FROM (SELECT DISTINCT game_event_ltz FROM logs_enhanced WHERE game_event_ltz IS NOT NULL)
"""

# Hour of each distinct local time.
HOUR_OF_DAY_SQL = """
SELECT game_event_ltz, CAST(hour(game_event_ltz) AS INTEGER) AS hour
FROM (SELECT DISTINCT game_event_ltz FROM logs_enhanced WHERE game_event_ltz IS NOT NULL)
"""

# File modification instants as wall clock in the four demonstration zones.
RENDER_IN_ZONES_SQL = """
SELECT file_name, zone, timezone(zone, last_modified) AS local_time
FROM log_files, (VALUES ('UTC'), ('Africa/Nairobi'), ('Pacific/Funafuti'), ('Asia/Shanghai')) z(zone)
"""

# Distinct local hours per label, descending.
LISTAGG_ORDERED_SQL = """
SELECT tod_name, string_agg(CAST(h AS VARCHAR), ',' ORDER BY h DESC) AS hours
FROM (SELECT DISTINCT tod_name, hour(game_event_ltz) AS h FROM logs_enhanced WHERE game_event_ltz IS NOT NULL)
GROUP BY tod_name
"""

# Events and distinct gamers per weekday and label.
EVENTS_BY_TIME_OF_DAY_SQL = """
SELECT dow_name, tod_name, count(*) AS events, count(DISTINCT gamer_name) AS gamers
FROM logs_enhanced GROUP BY dow_name, tod_name
"""

# Events and distinct gamers per place.
EVENTS_BY_LOCATION_SQL = """
SELECT country, region, city, count(*) AS events, count(DISTINCT gamer_name) AS gamers
FROM logs_enhanced GROUP BY country, region, city
"""

# Distinct gamers and events per zone and local day.
DAILY_ACTIVE_GAMERS_BY_ZONE_SQL = """
SELECT gamer_ltz_name, local_date, count(DISTINCT gamer_name) AS gamers, count(*) AS events
FROM (SELECT gamer_ltz_name, gamer_name,
             CAST(coalesce(game_event_ltz, timezone(gamer_ltz_name, timezone('UTC', game_event_utc))) AS DATE) AS local_date
      FROM logs_enhanced)
GROUP BY gamer_ltz_name, local_date
"""

# Per-gamer activity summary.
GAMER_ACTIVITY_SUMMARY_SQL = """
WITH per_label AS (
  SELECT gamer_name, tod_name, count(*) AS c FROM logs_enhanced WHERE gamer_name IS NOT NULL GROUP BY ALL
), top AS (
  SELECT gamer_name, arg_min(tod_name, (-c, tod_name)) AS top_tod FROM per_label GROUP BY gamer_name
)
SELECT e.gamer_name, count(*) AS events, min(game_event_utc) AS first_utc, max(game_event_utc) AS last_utc,
       count(DISTINCT gamer_ltz_name) AS zones, any_value(top.top_tod) AS top_tod
FROM logs_enhanced e JOIN top USING (gamer_name)
GROUP BY e.gamer_name
"""

# Gamers seen in two or more zones.
GAMERS_IN_MANY_ZONES_SQL = """
SELECT gamer_name, count(*) AS zone_count, list_sort(list(gamer_ltz_name)) AS zones
FROM (SELECT DISTINCT gamer_name, gamer_ltz_name FROM logs_enhanced
      WHERE gamer_name IS NOT NULL AND gamer_ltz_name IS NOT NULL)
GROUP BY gamer_name HAVING count(*) >= 2
"""

# Keys of the current feed held by two or more rows.
DUPLICATE_EVENT_KEYS_SQL = f"""
SELECT user_login, datetime_iso8601, user_event, count(*) AS rows, count(DISTINCT ip_address) AS addresses
FROM ({VIEW_LOGS_CURRENT_SQL})
WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND user_event IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

# Enriched rows whose key no current-feed row holds.
ORPHAN_ENHANCED_ROWS_SQL = f"""
SELECT {_ENHANCED_LIST} FROM logs_enhanced e
WHERE NOT EXISTS (SELECT 1 FROM ({VIEW_LOGS_CURRENT_SQL}) v
                  WHERE v.user_login = e.gamer_name AND v.datetime_iso8601 = e.game_event_utc
                    AND v.user_event = e.game_event_name)
"""

# The enriched table rebuilt from the raw logs.
BUILD_ENHANCED_LOGS_SQL = ENRICH_LOGS_SQL

# Truncated and refilled from the enrichment.
TRUNCATE_RELOAD_ENHANCED_SQL = ENRICH_LOGS_SQL

# Old rows plus one more copy of the enrichment.
APPEND_ENHANCED_RERUN_SQL = f"{TABLE_SCAN_SQL} UNION ALL SELECT * FROM ({ENRICH_LOGS_SQL})"

# Old rows plus enriched rows whose key the table lacks.
MERGE_INSERT_MISSING_SQL = f"""
{TABLE_SCAN_SQL} UNION ALL
SELECT * FROM ({ENRICH_LOGS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM logs_enhanced t WHERE t.gamer_name = s.gamer_name
                  AND t.game_event_utc = s.game_event_utc AND t.game_event_name = s.game_event_name)
"""

# Rows matching a current-feed key get the test address.
MERGE_UPDATE_MATCHED_SQL = f"""
SELECT CASE WHEN EXISTS (SELECT 1 FROM ({VIEW_LOGS_CURRENT_SQL}) v WHERE v.user_login = e.gamer_name
                         AND v.datetime_iso8601 = e.game_event_utc AND v.user_event = e.game_event_name)
            THEN '{PROBE_NEW_IP}' ELSE ip_address END AS ip_address,
       {", ".join(c for c in ENHANCED_COLUMNS if c != "ip_address")}
FROM logs_enhanced e
"""

# Enriched rows located today, but by no range with their stored place and zone.
ENHANCED_DRIFT_SQL = f"""
SELECT {_ENHANCED_LIST} FROM (SELECT *, {IP_INT_SQL.format(a='ip_address')} AS n FROM logs_enhanced) e
WHERE EXISTS (SELECT 1 FROM ip_locations l WHERE e.n BETWEEN l.start_ip_int AND l.end_ip_int)
  AND NOT EXISTS (SELECT 1 FROM ip_locations l WHERE e.n BETWEEN l.start_ip_int AND l.end_ip_int
                  AND l.city IS NOT DISTINCT FROM e.city AND l.region IS NOT DISTINCT FROM e.region
                  AND l.country IS NOT DISTINCT FROM e.country AND l.timezone IS NOT DISTINCT FROM e.gamer_ltz_name)
"""

# The enriched table without the probe gamer's rows.
DELETE_WHERE_SQL = f"SELECT {_ENHANCED_LIST} FROM logs_enhanced WHERE gamer_name IS DISTINCT FROM '{PROBE_LOGIN}'"
