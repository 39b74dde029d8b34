"""Merges, updates, deletes and deduplication of the enriched table."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from embertrail.functions.json_search import split_by_search, text_in_json
from embertrail.operators import merge
from embertrail.plans.enhanced import merge_into_enhanced
from embertrail.sources.tables import ENHANCED_COLUMNS

ENH_SCHEMA = (
    "ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz, city string, "
    "region string, country string, gamer_ltz_name string, game_event_ltz timestamp_ntz, dow_name string, tod_name string"
)
T = dt.datetime(2025, 1, 1, 10, 0)


def row(ip, gamer, event, t=T):
    return (ip, gamer, event, t, "c", "r", "XX", "UTC", t, "Wed", "Mid-morning")


def table(spark, rows):
    return spark.createDataFrame(rows, ENH_SCHEMA)


def test_merge_inserts_only_new_keys_and_is_idempotent(spark, work):
    target = f"{work}/t"
    table(spark, [row("1.1.1.1", "ann", "login"), row("1.1.1.1", "ann", "login")]).write.parquet(target)
    source = table(spark, [
        row("9.9.9.9", "ann", "login"),          # existing key, other address: not inserted
        row("2.2.2.2", "bob", "login"),
        row("2.2.2.3", "bob", "login"),          # same new key twice: both inserted
        row("3.3.3.3", None, "login"),           # NULL key part: inserted on every run
        row("4.4.4.4", "Ann", "login"),          # case differs: new
    ])
    merge_into_enhanced(spark, source, target)
    first = Counter((r.ip_address, r.gamer_name) for r in spark.read.parquet(target).collect())
    assert first == {("1.1.1.1", "ann"): 2, ("2.2.2.2", "bob"): 1, ("2.2.2.3", "bob"): 1, ("3.3.3.3", None): 1, ("4.4.4.4", "Ann"): 1}
    merge_into_enhanced(spark, source, target)
    second = Counter((r.ip_address, r.gamer_name) for r in spark.read.parquet(target).collect())
    assert second - first == {("3.3.3.3", None): 1}


def test_merge_options_null_safe_dedupe_and_short_insert_list(spark, work):
    target = f"{work}/t"
    table(spark, [row("1.1.1.1", None, "login")]).write.parquet(target)
    source = table(spark, [row("3.3.3.3", None, "login"), row("5.5.5.5", "cy", "x"), row("5.5.5.6", "cy", "x")])
    without_ltz = [c for c in ENHANCED_COLUMNS if c != "game_event_ltz"]
    merge_into_enhanced(spark, source, target, insert_columns=without_ltz, null_safe=True, dedupe_source=True)
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 2
    new = [r for r in rows if r.gamer_name == "cy"][0]
    assert new.game_event_ltz is None and new.dow_name == "Wed"


def test_update_matched_never_multiplies(spark):
    target = table(spark, [row("1", "ann", "login"), row("1", "ann", "login"), row("2", "bob", "x"), row("3", None, "x")])
    keys = spark.createDataFrame(
        [("ann", T, "login"), ("ann", T, "login"), (None, T, "x")], "gamer_name string, game_event_utc timestamp_ntz, game_event_name string"
    )
    out = merge.update_matched(target, keys, "ip_address", F.lit("updated"))
    assert sorted((r.ip_address, r.gamer_name) for r in out.collect()) == sorted(
        [("updated", "ann"), ("updated", "ann"), ("2", "bob"), ("3", None)], key=str
    )


def test_delete_where_keeps_null(spark):
    t = table(spark, [row("1", "qa probe user", "x"), row("2", None, "x"), row("3", "qa probe user ", "x")])
    kept = merge.delete_where(t, F.col("gamer_name") == "qa probe user")
    assert sorted(r.ip_address for r in kept.collect()) == ["2", "3"]


def test_dedupe_by_key_null_safe(spark, work):
    t = table(spark, [row("1", "a", "x"), row("2", "a", "x"), row(None, None, "x"), row("4", None, "x"), row("5", "a", None)])
    out = merge.dedupe_by_key(t)
    assert out.count() == 3
    assert out.columns[:3] == ["gamer_name", "game_event_utc", "game_event_name"]
    path, deduped = f"{work}/t", f"{work}/t_deduped"
    t.write.parquet(path)
    merge.dedupe_by_key(spark.read.parquet(path)).write.parquet(deduped)
    assert spark.read.parquet(deduped).count() == 3


@pytest.mark.parametrize(
    "text, hit",
    [
        ('{"user_login":"qa probe user"}', True),
        ('{"user_login":"\\u0071a probe user"}', True),
        ('{"qa probe user":1}', True),
        ('{"x":{"y":["qa probe user"]}}', True),
        ('{"x":"QA probe user"}', False),
        ('{"x":"qa probe"}', False),
        ('{"x":"qa","y":"probe user"}', False),
    ],
)
def test_text_search_in_keys_and_strings(text, hit):
    assert text_in_json(text, "qa probe user") is hit


def test_split_by_search_is_exact_and_whole(spark):
    # Made-up raw records for the test, including an escaped and a nested match.
    texts = ['{"a":"qa probe user"}', '{"a":"\\u0071a probe user"}', '{"a":1}', '{"a":"qa probe user","a":2}',
             '{"n":"x\\\\y"}', '{"k":{"qa probe user":null}}']
    df = spark.createDataFrame([(t,) for t in texts], "raw_log string")
    hits, misses = split_by_search(df, "raw_log", "qa probe user")
    assert sorted(r.raw_log for r in hits.collect()) == sorted([texts[0], texts[1], texts[5]])
    assert sorted(r.raw_log for r in misses.collect()) == sorted([texts[2], texts[3], texts[4]])


def test_made_up_event_round_trip(spark, work, tiny):
    """Insert a made-up event, merge it, then delete it again.

    The merges compare keys NULL-safely, so rows with a NULL key part are not
    inserted again and the count rises by exactly one.
    """
    from embertrail.operators.enrich import enrich
    from embertrail.operators.views import view_logs_current
    from embertrail.sources.loading import insert_json_records

    raw, target = f"{work}/raw", f"{work}/enh"
    spark.read.parquet(f"{tiny}/game_logs.parquet").write.parquet(raw)
    spark.read.parquet(f"{tiny}/logs_enhanced.parquet").write.parquet(target)
    locations = spark.read.parquet(f"{tiny}/ip_locations.parquet")
    before = spark.read.parquet(target).count()
    merge_into_enhanced(spark, enrich(view_logs_current(spark.read.parquet(raw)), locations), target, null_safe=True)
    after_merge = spark.read.parquet(target).count()
    # A made-up test event whose address lies inside a known range.
    loc = locations.where(F.col("timezone").isNotNull()).orderBy("start_ip_int").first()
    ip = ".".join(str((loc.start_ip_int >> s) & 255) for s in (24, 16, 8, 0))
    insert_json_records(spark, [f'{{"user_login":"made-up tester","ip_address":"{ip}","user_event":"trial","datetime_iso8601":"2025-02-14 08:30:00"}}'], raw)
    merge_into_enhanced(spark, enrich(view_logs_current(spark.read.parquet(raw)), locations), target, null_safe=True)
    assert spark.read.parquet(target).count() == after_merge + 1
    kept = merge.delete_where(spark.read.parquet(target), F.col("gamer_name") == "made-up tester")
    kept.write.parquet(f"{work}/enh_after_delete")
    assert spark.read.parquet(f"{work}/enh_after_delete").count() == after_merge >= before


@pytest.mark.parametrize("null_safe", [False, True])
def test_small_source_probe_equals_shuffled_merge(spark, null_safe):
    import random

    rng = random.Random(4)
    names = ["ann", "bob", None, "Ann", "cy "]
    times = [T + dt.timedelta(minutes=m) for m in range(6)] + [None]
    events = ["login", None, "x"]

    def rand_rows(n):
        return [row(str(i), rng.choice(names), rng.choice(events), rng.choice(times)) for i in range(n)]

    target, source = table(spark, rand_rows(200)), table(spark, rand_rows(60))
    plain = Counter(tuple(r) for r in merge.rows_to_insert(source, target, null_safe=null_safe).collect())
    lo, hi = T, T + dt.timedelta(minutes=5)
    probed = merge.rows_to_insert(source, target, null_safe=null_safe, source_key_bound=60, time_range=(lo, hi))
    assert Counter(tuple(r) for r in probed.collect()) == plain
    plan = probed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
