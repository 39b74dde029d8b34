"""Reports on gamers: linked accounts, sessions, players online at once, weekly retention, and an anonymous copy."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embertrail.functions.ip import is_valid_ipv4
from embertrail.operators import sessions
from embertrail.operators.anonymise import anonymised
from embertrail.operators.graph import connected_groups, star_links
from embertrail.operators.sessions import DEFAULT_GAP
from embertrail.plans.enhanced import enhanced
from embertrail.plans.locations import IP_INT_SQL
from embertrail.sources.tables import write_table
from embertrail.workspace import new_run_dir


def linked_accounts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Gamers who share valid addresses, directly or through others, by group.

    A group is named after its first gamer.  Gamers linked to nobody are left out.
    """
    work = work_dir or new_run_dir(spark, "linked_accounts")
    rows = enhanced(spark, tables_dir).where(F.col("gamer_name").isNotNull() & is_valid_ipv4(F.col("ip_address")))
    groups = connected_groups(star_links(rows, "ip_address", "gamer_name"), work)
    sizes = groups.groupBy("first_node").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "first_node").select(
        F.col("node").alias("gamer_name"), F.col("first_node").alias("group_name"), "group_size"
    )


def play_sessions(spark: SparkSession, tables_dir: str, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Each gamer's play sessions: events with no pause longer than ``gap``."""
    return sessions.play_sessions(enhanced(spark, tables_dir), gap)


def concurrent_players(spark: SparkSession, tables_dir: str, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """For each hour: the most gamers online at once, when that was, and all gamers online in it."""
    return sessions.concurrent_players(play_sessions(spark, tables_dir, gap))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the gamers first seen in a week have events in each later week.

    Weeks begin on Monday, by UTC date.
    """
    week = F.trunc(F.to_date("game_event_utc"), "week")
    seen = enhanced(spark, tables_dir).where("gamer_name IS NOT NULL").select("gamer_name", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("gamer_name")).alias("cohort_week")
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    counts = seen.select("week", cohort).groupBy("cohort_week", week_no).agg(F.count("*").alias("gamers"))
    # Everybody in a cohort is seen in its first week.
    size = F.max(F.when(F.col("week_no") == 0, F.col("gamers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("gamers") / F.col("cohort_size"))


def anonymise_enhanced_logs(
    spark: SparkSession, tables_dir: str, k: int = 10, secret: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """A copy of the enriched table without names or addresses, in which every place has at least ``k`` gamers.

    Gamers have the same ids in every run with the same ``secret``; without
    one, each run draws its own.
    """
    work = work_dir or new_run_dir(spark, "anonymise_enhanced_logs")
    copy = anonymised(enhanced(spark, tables_dir), k, secret or secrets.token_hex(32), work)
    write_table(copy, f"{work}/anonymous_logs")
    return spark.read.parquet(f"{work}/anonymous_logs")


# --- DuckDB SQL stating each report, over views named as the tables ---

# Groups of gamers linked by valid addresses, found by walking from every gamer.
LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE uses AS (
  SELECT DISTINCT gamer_name, ip_address FROM logs_enhanced
  WHERE gamer_name IS NOT NULL AND {IP_INT_SQL.format(a='ip_address')} IS NOT NULL
), links AS (
  SELECT DISTINCT a.gamer_name AS a, b.gamer_name AS b FROM uses a JOIN uses b USING (ip_address)
), reach AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT a AS gamer_name, min(b) AS group_name, count(*) AS group_size FROM reach GROUP BY a HAVING count(*) > 1
"""

# Sessions with pauses of at most 30 minutes.
PLAY_SESSIONS_SQL = """
WITH e AS (
  SELECT gamer_name, game_event_utc AS t, game_event_name, min(tod_name) AS tod
  FROM logs_enhanced WHERE gamer_name IS NOT NULL GROUP BY ALL
), b AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY gamer_name ORDER BY t) > INTERVAL 30 MINUTE, true) AS begins FROM e
), s AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY gamer_name ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM b
)
SELECT gamer_name, min(t) AS start_utc, max(t) AS end_utc, count(*) AS events, min((t, tod))[2] AS start_tod
FROM s GROUP BY gamer_name, session
"""

# Gamers online at each instant that a session begins or an hour starts, and their peak by hour.
CONCURRENT_PLAYERS_SQL = f"""
WITH s AS MATERIALIZED ({PLAY_SESSIONS_SQL}), reached AS (
  SELECT gamer_name, start_utc, end_utc,
         unnest(generate_series(date_trunc('hour', start_utc), date_trunc('hour', end_utc), INTERVAL 1 HOUR)) AS hour_utc
  FROM s
), instants AS (SELECT DISTINCT hour_utc, greatest(start_utc, hour_utc) AS instant FROM reached), online AS (
  SELECT i.hour_utc, i.instant, count(*) AS n
  FROM instants i JOIN reached r ON i.hour_utc = r.hour_utc AND i.instant BETWEEN r.start_utc AND r.end_utc GROUP BY ALL
)
SELECT hour_utc, max(n) AS peak, arg_min(instant, (-n, instant)) AS peak_utc,
       (SELECT count(DISTINCT gamer_name) FROM reached r WHERE r.hour_utc = o.hour_utc) AS gamers
FROM online o GROUP BY hour_utc
"""

# Gamers of each cohort seen in each week.
WEEKLY_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT gamer_name, CAST(date_trunc('week', game_event_utc) AS DATE) AS week
  FROM logs_enhanced WHERE gamer_name IS NOT NULL
), c AS (SELECT gamer_name, min(week) AS cohort_week FROM w GROUP BY gamer_name),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_no, count(*) AS gamers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS share
FROM w JOIN c USING (gamer_name) JOIN n USING (cohort_week) GROUP BY ALL
"""
