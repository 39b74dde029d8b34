"""Whole jobs on a small tables folder built by the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from embertrail.operators import merge
from embertrail.operators.enrich import enrich
from embertrail.operators.views import view_logs_current
from embertrail.plans import enhanced, staged_files
from embertrail.plans.enhanced import merge_into_enhanced
from embertrail.sources.tables import ENHANCED_COLUMNS, copy_table

UTC = dt.timezone.utc
LOC_SCHEMA = (
    "start_ip string, end_ip string, start_ip_int bigint, end_ip_int bigint, join_key bigint, "
    "city string, region string, country string, timezone string"
)
FILES_SCHEMA = "file_name string, last_modified timestamp, body binary"


def event(i, agent=False):
    rec = {"user_login": f"gamer_{i}", "user_event": "login", "datetime_iso8601": f"2025-01-0{1 + i % 9} 10:00:00.000"}
    if agent:
        rec["agent"] = "VRKit/3.2"
    else:
        rec["ip_address"] = f"1.0.0.{i % 200 + 1}"
    return rec


def build_tables(spark, root, files):
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{root}/log_files.parquet")
    spark.createDataFrame(
        [("1.0.0.0", "1.0.0.255", 16777216, 16777471, 16777216, "Paris", "IDF", "FR", "Europe/Paris")], LOC_SCHEMA
    ).write.parquet(f"{root}/ip_locations.parquet")
    return root


def test_reconcile_flags_hold_then_fail_on_a_short_file(spark, work):
    good = [(f"feed/{n}.json", dt.datetime(2025, 1, 1, n, tzinfo=UTC), json.dumps([event(10 * n + i) for i in range(10)]).encode())
            for n in range(3)]
    ok = staged_files.layer_count_reconcile(spark, build_tables(spark, f"{work}/a", good)).first()
    assert (ok.file_count, ok.expected_rows, ok.raw_rows, ok.view_rows, ok.enriched_rows) == (3, 30, 30, 30, 30)
    assert (ok.raw_ok, ok.view_ok, ok.enriched_ok) == (True, True, True)
    short = good + [("feed/short.json", dt.datetime(2025, 1, 2, tzinfo=UTC), json.dumps([event(99), event(98, agent=True)]).encode())]
    bad = staged_files.layer_count_reconcile(spark, build_tables(spark, f"{work}/b", short)).first()
    assert (bad.file_count, bad.expected_rows, bad.raw_rows, bad.view_rows, bad.enriched_rows) == (4, 40, 32, 31, 31)
    assert (bad.raw_ok, bad.view_ok, bad.enriched_ok) == (False, False, True)


def test_plain_append_rerun_adds_rows_again(spark, work, tiny):
    target = f"{work}/enh"
    copy_table(spark, f"{tiny}/logs_enhanced.parquet", target)
    before = spark.read.parquet(target).count()
    rows = enrich(view_logs_current(spark.read.parquet(f"{tiny}/game_logs.parquet")), spark.read.parquet(f"{tiny}/ip_locations.parquet"))
    n = rows.count()
    for _ in range(2):
        rows.toDF(*ENHANCED_COLUMNS).write.mode("append").parquet(target)
    assert spark.read.parquet(target).count() == before + 2 * n


def test_snapshot_survives_later_changes(spark, work, tiny):
    original, backup = f"{work}/enh", f"{work}/backup"
    copy_table(spark, f"{tiny}/logs_enhanced.parquet", original)
    snapshot = copy_table(spark, original, backup)
    want = Counter(tuple(r) for r in snapshot.collect())
    # Later changes to the original: a merge appends to it, an update writes a new version of it.
    source = spark.read.parquet(original).withColumn("gamer_name", F.lit(None).cast("string"))
    merge_into_enhanced(spark, source, original)
    keys = spark.read.parquet(original).select("gamer_name", "game_event_utc", "game_event_name").limit(5)
    merge.update_matched(spark.read.parquet(original), keys, "ip_address", F.lit("updated by test merge")).write.parquet(
        f"{work}/enh_v2"
    )
    assert spark.read.parquet(original).count() == 2 * sum(want.values())
    assert spark.read.parquet(f"{work}/enh_v2").where(F.col("ip_address") == "updated by test merge").count() >= 5
    assert Counter(tuple(r) for r in spark.read.parquet(backup).collect()) == want


def test_build_registers_the_table(spark, tiny):
    built = enhanced.build_enhanced_logs(spark, tiny, name="logs_enhanced_built")
    assert spark.table("logs_enhanced_built").count() == built.count() > 0
    assert spark.sql("SELECT count(*) AS n FROM logs_enhanced_built").first().n == built.count()


@pytest.mark.parametrize("runs", [1, 2])
def test_truncate_reload_never_duplicates(spark, tiny, work, runs):
    result = None
    for i in range(runs):
        result = enhanced.truncate_reload_enhanced(spark, tiny, work_dir=f"{work}/run{i}")
    expected = enrich(view_logs_current(spark.read.parquet(f"{tiny}/game_logs.parquet")), spark.read.parquet(f"{tiny}/ip_locations.parquet"))
    assert result.count() == expected.count()
    assert result.columns == list(ENHANCED_COLUMNS)
