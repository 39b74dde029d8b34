"""Jobs that mend or renew whole tables: ranges, places, missed files, upserts and erasure.

Each job writes the tables it changes to a new tables folder (``work_dir``)
and leaves the given ones as they are, so it can be run again on its result.
"""

from __future__ import annotations

import datetime as dt
import gzip
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.json_fields import field_text, record_variant
from embertrail.functions.localtime import time_of_day_lookup, truncate_to_second
from embertrail.operators import merge
from embertrail.operators.enrich import enrich
from embertrail.operators.flat_ranges import flatten_ranges, rank_of, relocate
from embertrail.operators.sizing import spread_input
from embertrail.operators.views import view_logs_current
from embertrail.plans.locations import ENRICH_LOGS_SQL, IP_INT_SQL, TIME_OF_DAY_CASE_SQL
from embertrail.plans.raw_logs import PROBE_LOGIN
from embertrail.sources import loading, staging
from embertrail.sources.loading import LOAD_COLUMN, LOADED
from embertrail.sources.tables import (
    ENHANCED_COLUMNS,
    ENHANCED_TABLE,
    EVENT_KEY,
    FEED_TABLE,
    LOAD_HISTORY_TABLE,
    LOCATIONS_TABLE,
    RAW_TABLE,
    STAGED_FILES_TABLE,
    next_batch,
    read_table,
    table_path,
    write_table,
    write_together,
)
from embertrail.streaming.change_feed import batch_bounds
from embertrail.workspace import new_run_dir

# The busiest automated account.
GRINDING_LOGIN = "grindbot_prime"


def _replaced(spark: SparkSession, work: str, name: str, rows: DataFrame) -> DataFrame:
    write_table(rows, table_path(work, name))
    return read_table(spark, work, name)


def flatten_range_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the range table without overlaps or ranges that cross a /16 block."""
    work = work_dir or new_run_dir(spark, "flatten_range_table")
    return _replaced(spark, work, LOCATIONS_TABLE, flatten_ranges(read_table(spark, tables_dir, LOCATIONS_TABLE)))


def refresh_enhanced_locations(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Correct place, zone and local time of every enriched row by today's ranges with a zone."""
    work = work_dir or new_run_dir(spark, "refresh_enhanced_locations")
    zoned = read_table(spark, tables_dir, LOCATIONS_TABLE).where("timezone IS NOT NULL")
    write_table(flatten_ranges(zoned), f"{work}/zoned_ranges")
    rows = read_table(spark, tables_dir, ENHANCED_TABLE).select(*ENHANCED_COLUMNS)
    return _replaced(spark, work, ENHANCED_TABLE, relocate(rows, spark.read.parquet(f"{work}/zoned_ranges")))


def upsert_enhanced_from_feed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh enriched rows from the scheduled loader's raw records, and add those missing.

    Of several records with one event key, the first by address, zone and
    place counts.  Records with a null key part match nothing and are added.
    """
    work = work_dir or new_run_dir(spark, "upsert_enhanced_from_feed")
    feed = view_logs_current(read_table(spark, tables_dir, FEED_TABLE))
    source = enrich(feed, read_table(spark, tables_dir, LOCATIONS_TABLE), time_of_day_lookup(spark))
    rank = ("ip_address", "gamer_ltz_name", "country", "region", "city")
    target = read_table(spark, tables_dir, ENHANCED_TABLE).select(*ENHANCED_COLUMNS)
    return _replaced(spark, work, ENHANCED_TABLE, merge.upsert(target, source, rank_of(rank)))


def due_files(files: DataFrame, history: DataFrame, prefix: str = "") -> DataFrame:
    """Staged files under ``prefix`` whose present version was never loaded: missed, failed or rewritten since."""
    loaded = history.where(F.col("status") == LOADED).groupBy(F.col("file_name").alias("__name"))
    versions = loaded.agg(F.max("file_last_modified").alias("__version"))
    listed = files.where(F.col("file_name").startswith(prefix)).select("file_name", "last_modified")
    current = (F.col("file_name") == F.col("__name")) & (F.col("__version") >= F.col("last_modified"))
    due = listed.join(versions, current, "left_anti").select(F.col("file_name").alias("__due"), F.col("last_modified").alias("__at"))
    same = F.col("file_name").eqNullSafe(F.col("__due")) & F.col("last_modified").eqNullSafe(F.col("__at"))
    return spread_input(files).join(due.distinct(), same, "left_semi")


def catch_up(
    files: DataFrame, locations: DataFrame, target: str, history: str, staging_path: str, clock: dt.datetime, prefix: str = ""
) -> int:
    """Load the due files and merge their events into the enriched table at ``target``.

    The rows and the history entries of all attempted files count together or
    not at all.  Returns how many events were read.
    """
    spark = files.sparkSession
    stamp = truncate_to_second(F.lit(clock).cast("timestamp"))
    outcome = loading.stage_outcome(
        due_files(files, loading.read_history(spark, history), prefix),
        loading.typed_rows(stamp),
        staging_path,
    )
    typed = outcome.where("reason IS NULL").select(F.inline("rows"))
    count, times = batch_bounds(typed)
    enriched = enrich(typed, locations, time_of_day_lookup(spark))
    existing = loading.read_loaded(spark, target, history).select(*ENHANCED_COLUMNS)
    new_rows = merge.rows_to_insert(enriched, existing, source_key_bound=count, time_range=times)
    entries = loading.history_rows(outcome, F.lit(clock))
    frames = {target: merge.insert_shape(new_rows), history: entries}
    write_together(frames, history, LOAD_COLUMN, next_batch(spark, history))
    return count


def catch_up_files(
    spark: SparkSession, tables_dir: str, prefix: str = "", clock: dt.datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Load staged files that the loader missed or that were rewritten since, and merge their events."""
    work = work_dir or new_run_dir(spark, "catch_up_files")
    target, history = f"{work}/{ENHANCED_TABLE}", f"{work}/{LOAD_HISTORY_TABLE}"
    earlier = read_table(spark, tables_dir, ENHANCED_TABLE).select(*ENHANCED_COLUMNS)
    loading.start_history(read_table(spark, tables_dir, LOAD_HISTORY_TABLE), history, earlier, target)
    catch_up(
        read_table(spark, tables_dir, STAGED_FILES_TABLE),
        read_table(spark, tables_dir, LOCATIONS_TABLE),
        target,
        history,
        f"{work}/_staging_load",
        clock or dt.datetime.now(dt.timezone.utc).replace(microsecond=0),
        prefix,
    )
    return loading.read_loaded(spark, target, history).select(*ENHANCED_COLUMNS)


# --- erasure --------------------------------------------------------------------


def same_gamer(name: Column, names: Sequence[str]) -> Column:
    """Whether a gamer is one of ``names``, whatever the case and the spaces around; false for null."""
    return F.coalesce(F.upper(F.trim(name)).isin(*[F.upper(F.trim(F.lit(n))) for n in names]), F.lit(False))


def _gzipped(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: None if body is None else gzip.compress(body, mtime=0))


def erased_files(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Staged files without the records of some gamers, with ``rows_removed``, ``rows_left`` and ``reason``.

    A file that held none, or that is rejected (``reason`` tells why), keeps
    its bytes; the others are written anew under their names and times,
    gzipped if they were.
    """
    parsed = staging.parsed_files(files.select(*staging.STAGE_COLUMNS))
    left = F.filter(F.arrays_zip("records", "texts"), lambda both: ~same_gamer(field_text(both["records"], "user_login"), names))
    counted = parsed.select("*", F.explode(F.array(left)).alias("__left"))
    removed = F.coalesce(F.size("records") - F.size("__left"), F.lit(0))
    text = F.when(removed > 0, F.concat(F.lit("["), F.array_join("__left.texts", ","), F.lit("]")))
    written = text.cast("binary")
    packed = F.pandas_udf(_gzipped, "binary")(F.when(staging.is_gzip_name(F.col("file_name")), written))
    return counted.select(
        "file_name",
        "last_modified",
        F.coalesce(packed, written, F.col("body")).alias("body"),
        removed.cast("bigint").alias("rows_removed"),
        F.coalesce(F.size("__left"), F.lit(0)).cast("bigint").alias("rows_left"),
        "reason",
    )


def erase_gamers(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = (PROBE_LOGIN, GRINDING_LOGIN), work_dir: str | None = None
) -> DataFrame:
    """Remove some gamers from the raw, staged and enriched tables, so that no later load brings them back.

    Returns the rows removed and left in each table.  Rejected files, which
    cannot be searched, are listed in ``<work_dir>/rejected_files``.
    """
    work = work_dir or new_run_dir(spark, "erase_gamers")
    report = []
    for name in (RAW_TABLE, FEED_TABLE, ENHANCED_TABLE):
        rows = read_table(spark, tables_dir, name)
        gamer = F.col("gamer_name") if name == ENHANCED_TABLE else field_text(record_variant(F.col("raw_log")), "user_login")
        left = _replaced(spark, work, name, spread_input(rows).where(~same_gamer(gamer, names))).count()
        report.append((name, rows.count() - left, left))
    files = _replaced(spark, work, STAGED_FILES_TABLE, erased_files(read_table(spark, tables_dir, STAGED_FILES_TABLE), names))
    staging.rejected_files(files).write.parquet(f"{work}/rejected_files")
    totals = files.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_removed", "rows_left")))
    others = spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")
    return others.unionByName(totals.withColumn("table_name", F.lit(STAGED_FILES_TABLE)))


# --- DuckDB SQL stating each job's result, over views named as the tables ---

_FLAT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY end_ip_int - start_ip_int, start_ip_int, timezone NULLS LAST, country NULLS LAST,
                               region NULLS LAST, city NULLS LAST) AS rank
  FROM ip_locations WHERE {condition}
), cuts AS (
  SELECT start_ip_int AS p FROM r UNION SELECT end_ip_int + 1 FROM r
  UNION SELECT unnest(generate_series((start_ip_int // 65536 + 1) * 65536, end_ip_int, 65536)) FROM r
), segments AS (SELECT p AS a, lead(p) OVER (ORDER BY p) - 1 AS b FROM cuts
), won AS (
  SELECT a, b, min(rank) AS rank FROM segments JOIN r ON a BETWEEN start_ip_int AND end_ip_int GROUP BY a, b
), marked AS (
  SELECT *, coalesce(a <> lag(b) OVER o + 1 OR rank <> lag(rank) OVER o OR a % 65536 = 0, true) AS begins
  FROM won WINDOW o AS (ORDER BY a)
), runs AS (SELECT *, sum(begins::INT) OVER (ORDER BY a) AS run FROM marked)
SELECT min(a) AS a, max(b) AS b, rank FROM runs GROUP BY run, rank
"""

_DOTTED_SQL = "concat_ws('.', {n} >> 24, ({n} >> 16) & 255, ({n} >> 8) & 255, {n} & 255)"

# Ranges without overlaps, cut at /16 blocks.
FLATTEN_RANGE_TABLE_SQL = f"""
SELECT {_DOTTED_SQL.format(n='a')} AS start_ip, {_DOTTED_SQL.format(n='b')} AS end_ip, a AS start_ip_int, b AS end_ip_int,
       a - a % 65536 AS join_key, city, region, country, timezone
FROM ({_FLAT_SQL.format(condition='true')}) f JOIN (
  SELECT *, row_number() OVER (ORDER BY end_ip_int - start_ip_int, start_ip_int, timezone NULLS LAST, country NULLS LAST,
                               region NULLS LAST, city NULLS LAST) AS rank FROM ip_locations) r USING (rank)
"""

_BEST_PLACE_SQL = f"""
SELECT e.*, l.start_ip_int IS NOT NULL AS found, l.city AS c, l.region AS r, l.country AS k, l.timezone AS z
FROM (SELECT *, row_number() OVER () AS row, {IP_INT_SQL.format(a='ip_address')} AS n FROM logs_enhanced) e
LEFT JOIN ip_locations l ON e.n BETWEEN l.start_ip_int AND l.end_ip_int AND l.timezone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.row ORDER BY l.end_ip_int - l.start_ip_int, l.start_ip_int, l.timezone NULLS LAST,
                           l.country NULLS LAST, l.region NULLS LAST, l.city NULLS LAST) = 1
"""

# Every enriched row with the place of the narrowest zoned range of its address.
REFRESH_ENHANCED_LOCATIONS_SQL = f"""
SELECT ip_address, gamer_name, game_event_name, game_event_utc, if(found, c, city) AS city, if(found, r, region) AS region,
       if(found, k, country) AS country, if(found, z, gamer_ltz_name) AS gamer_ltz_name,
       if(found, t, coalesce(game_event_ltz, t)) AS game_event_ltz, if(found, strftime(t, '%a'), dow_name) AS dow_name,
       if(found, {TIME_OF_DAY_CASE_SQL.format(h='hour(t)')}, tod_name) AS tod_name
FROM (SELECT *, timezone(if(found, z, gamer_ltz_name), timezone('UTC', game_event_utc)) AS t FROM ({_BEST_PLACE_SQL}))
"""

_KEY = ", ".join(EVENT_KEY)
_OTHERS = [c for c in ENHANCED_COLUMNS if c not in EVENT_KEY]
_MATCH_SQL = " AND ".join(f"t.{c} = s.{c}" for c in EVENT_KEY)

# The enriched table after an upsert from the scheduled loader's records.
UPSERT_ENHANCED_FROM_FEED_SQL = f"""
WITH source AS MATERIALIZED ({ENRICH_LOGS_SQL.replace('game_logs', 'feed_logs')}), keyed AS MATERIALIZED (
  SELECT * FROM source WHERE {' AND '.join(f'{c} IS NOT NULL' for c in EVENT_KEY)}
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY ip_address, gamer_ltz_name, country NULLS LAST, region NULLS LAST,
                             city NULLS LAST) = 1
)
SELECT {', '.join(f't.{c}' if c in EVENT_KEY else f'if(s.ip_address IS NULL, t.{c}, s.{c}) AS {c}' for c in ENHANCED_COLUMNS)}
FROM logs_enhanced t LEFT JOIN keyed s ON {_MATCH_SQL}
UNION ALL SELECT * FROM keyed s WHERE NOT EXISTS (SELECT 1 FROM logs_enhanced t WHERE {_MATCH_SQL})
UNION ALL SELECT * FROM source WHERE {' OR '.join(f'{c} IS NULL' for c in EVENT_KEY)}
"""
