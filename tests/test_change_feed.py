"""Change feed: reading does not consume, merging does, replays add nothing."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from embertrail.streaming import change_feed as cf
from embertrail.streaming.offsets import read_offset, write_offset

UTC = dt.timezone.utc


def staged(spark, rows):
    return spark.createDataFrame(rows, "file_name string, last_modified timestamp, body binary")


def record(login, ip, when="2025-03-05 10:00:00.000"):
    return {"user_login": login, "user_event": "login", "ip_address": ip, "datetime_iso8601": when}


def locations(spark):
    return spark.createDataFrame(
        [("1.0.0.0", "1.0.0.255", 16777216, 16777471, 16777216, "c", "r", "XX", "Europe/Paris")],
        "start_ip string, end_ip string, start_ip_int bigint, end_ip_int bigint, join_key bigint, "
        "city string, region string, country string, timezone string",
    )


def test_pending_rows_follow_file_times_not_event_times(spark):
    files = staged(spark, [
        ("old.json", dt.datetime(2025, 2, 1, tzinfo=UTC), json.dumps([record("a", "1.0.0.1")]).encode()),
        ("new.json", dt.datetime(2025, 3, 2, tzinfo=UTC), json.dumps([record("b", "1.0.0.2", "2024-01-01 00:00:00")]).encode()),
        ("bad.json", dt.datetime(2025, 3, 3, tzinfo=UTC), b'[{"a":1,"a":1}]'),
        ("legacy.json", dt.datetime(2025, 3, 4, tzinfo=UTC), json.dumps([{"agent": "x", "user_login": "c"}]).encode()),
    ])
    first = Counter(tuple(r) for r in cf.pending_rows(files, cf.DEFAULT_OFFSET).drop("last_modified").collect())
    second = Counter(tuple(r) for r in cf.pending_rows(files, cf.DEFAULT_OFFSET).drop("last_modified").collect())
    assert first == second
    assert sorted((k[0], k[4]) for k in first) == [("legacy.json", "c"), ("new.json", "b")]
    summary = cf.pending_summary(cf.pending_rows(files, cf.DEFAULT_OFFSET)).first()
    assert (summary.pending_rows, summary.has_data) == (2, True)
    later = cf.pending_summary(cf.pending_rows(files, dt.datetime(2025, 3, 4, tzinfo=UTC))).first()
    assert (later.pending_rows, later.has_data) == (0, False)


def test_offsets_round_trip(spark, work):
    path = f"{work}/offset"
    assert read_offset(spark, path, cf.DEFAULT_OFFSET) == cf.DEFAULT_OFFSET
    value = dt.datetime(2025, 3, 9, 12, 30, 1, tzinfo=UTC)
    write_offset(spark, path, value)
    assert read_offset(spark, path, cf.DEFAULT_OFFSET) == value


def test_merge_consumes_and_skips_empty_runs(spark, work):
    seed = f"{work}/seed"
    spark.createDataFrame([], "ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz, "
                              "city string, region string, country string, gamer_ltz_name string, game_event_ltz timestamp_ntz, "
                              "dow_name string, tod_name string").write.parquet(seed)
    target, offset_path = f"{work}/target", f"{work}/offset"
    cf.seed_target(spark, seed, target)
    files = staged(spark, [
        ("a.json", dt.datetime(2025, 3, 2, tzinfo=UTC), json.dumps([record("a", "1.0.0.1"), record("z", "9.9.9.9")]).encode()),
        ("b.json", dt.datetime(2025, 3, 3, tzinfo=UTC), json.dumps([record("b", "1.0.0.2"), record(None, "1.0.0.3")]).encode()),
    ])
    assert cf.merge_pending(spark, files, locations(spark), target, offset_path, f"{work}/staging") == dt.datetime(2025, 3, 3, tzinfo=UTC)
    merged = cf.enhanced_rows(target, spark)
    assert sorted(str(r.gamer_name) for r in merged.collect()) == ["None", "a", "b"]
    assert read_offset(spark, offset_path, cf.DEFAULT_OFFSET) == dt.datetime(2025, 3, 3, tzinfo=UTC)
    assert cf.merge_pending(spark, files, locations(spark), target, offset_path, f"{work}/staging") is None
    assert cf.enhanced_rows(target, spark).count() == 3


def test_replayed_batch_adds_nothing(spark, work):
    seed, target = f"{work}/seed", f"{work}/target"
    spark.createDataFrame([("1.0.0.9", "old", "login")], "ip_address string, gamer_name string, game_event_name string").select(
        "ip_address", "gamer_name", "game_event_name", F.lit(None).cast("timestamp_ntz").alias("game_event_utc"),
        *[F.lit(None).cast("string").alias(c) for c in ("city", "region", "country", "gamer_ltz_name")],
        F.lit(None).cast("timestamp_ntz").alias("game_event_ltz"), F.lit("Mon").alias("dow_name"), F.lit("x").alias("tod_name"),
    ).write.parquet(seed)
    cf.seed_target(spark, seed, target)
    source = cf.enhanced_rows(target, spark).withColumn("gamer_name", F.lit(None).cast("string"))
    cf.merge_batch(spark, source, target, 7)
    once = cf.enhanced_rows(target, spark).count()
    cf.merge_batch(spark, source, target, 7)
    assert cf.enhanced_rows(target, spark).count() == once == 2


def test_feed_is_independent_of_session_zone(spark, work):
    files = staged(spark, [
        ("a.json", dt.datetime(2025, 3, 1, 0, 30, tzinfo=UTC), json.dumps([record("a", "1.0.0.1")]).encode()),
        ("b.json", dt.datetime(2025, 2, 28, 23, 30, tzinfo=UTC), json.dumps([record("b", "1.0.0.2")]).encode()),
    ])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for zone in ["UTC", "America/Denver", "Asia/Kathmandu"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(sorted(r.log_file_name for r in cf.pending_rows(files, cf.DEFAULT_OFFSET).collect()))
            path = f"{work}/offset_{zone.replace('/', '_')}"
            write_offset(spark, path, dt.datetime(2025, 3, 1, 0, 30, tzinfo=UTC))
            assert read_offset(spark, path, cf.DEFAULT_OFFSET) == dt.datetime(2025, 3, 1, 0, 30, tzinfo=UTC)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert seen == [["a.json"]] * 3


def test_typed_changes_read_only_newer_batches(spark, work):
    from embertrail.streaming.file_ingest import ingest_batch

    typed, rejects = f"{work}/typed", f"{work}/rejects"
    first = staged(spark, [("a.json", dt.datetime(2025, 3, 2, tzinfo=UTC), json.dumps([record("a", "1.0.0.1")]).encode())])
    second = staged(spark, [
        ("b.json", dt.datetime(2025, 3, 3, tzinfo=UTC), json.dumps([record("b", "1.0.0.2"), record("c", "1.0.0.3")]).encode()),
        ("bad.json", dt.datetime(2025, 3, 3, tzinfo=UTC), b"[1,"),
    ])
    ingest_batch(first, 0, typed, rejects)
    ingest_batch(second, 1, typed, rejects)
    ingest_batch(second, 1, typed, rejects)  # a replayed batch reuses its committed partition
    assert cf.latest_batch(spark, typed) == 1
    changes = cf.typed_changes(spark, typed, after_batch=0)
    assert sorted(r.user_login for r in changes.collect()) == ["b", "c"]
    assert "PartitionFilters: [isnotnull(ingest_batch" in changes._jdf.queryExecution().executedPlan().toString()
    assert spark.read.parquet(rejects).select("file_name").collect()[0].file_name == "bad.json"
