"""Upkeep jobs against plain Python over the same tables, run again on their own results, and after a crash."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from embertrail.operators.enrich import enrich
from embertrail.operators.flat_ranges import flatten_ranges
from embertrail.plans import gamers, layers, staged_files, upkeep
from embertrail.sources import loading, staging, tables
from embertrail.sources.tables import ENHANCED_COLUMNS, EVENT_KEY
from tests.test_change_feed import UTC, locations, record, staged
from tests.test_loads import _no_duplicates, python_files


def value(text):
    """A JSON value in one form, or None for text that is not one."""
    try:
        return json.dumps(json.loads(text, object_pairs_hook=_no_duplicates), sort_keys=True)
    except ValueError:
        return None


def column(tables_dir, table, name="raw_log"):
    return pq.read_table(f"{tables_dir}/{table}.parquet", columns=[name]).column(0).to_pylist()


def link_other_tables(spark, tables_dir, work, names):
    """A job's result folder becomes a full tables folder."""
    for name in names:
        tables.copy_table(spark, tables.table_path(tables_dir, name), tables.table_path(work, name))


def test_flat_ranges_pick_the_narrowest_for_every_address(spark):
    rows = [(0, 200_000, "a", None, None, "UTC"), (65_000, 66_000, "b", None, None, "UTC"), (65_500, 65_600, None, "r", None, None),
            (65_500, 65_600, None, None, None, None), (65_590, 65_690, "c", "r", "k", "UTC"), (7, 5, "x", None, None, None),
            (150_000, 150_000, "d", None, None, None), (None, 9, "y", None, None, None)]
    names = ["start_ip_int", "end_ip_int", "city", "region", "country", "timezone"]
    flat = flatten_ranges(spark.createDataFrame(rows, "start_ip_int bigint, end_ip_int bigint, city string, region string, country string, timezone string"))
    got = {}
    for r in flat.collect():
        assert r.start_ip_int // 65536 == r.end_ip_int // 65536 == r.join_key // 65536
        for address in range(r.start_ip_int, r.end_ip_int + 1):
            assert address not in got
            got[address] = (r.city, r.region, r.country, r.timezone)
    valid = [dict(zip(names, r)) for r in rows if r[0] is not None and r[0] <= r[1]]

    def rank(r):
        order = [r[c] for c in ("start_ip_int", "timezone", "country", "region", "city")]
        return r["end_ip_int"] - r["start_ip_int"], [(v is None, v if v is not None else 0) for v in order]

    for address in [*range(0, 200_002, 997), *range(65_400, 65_800), 149_999, 150_000, 150_001]:
        inside = [r for r in valid if r["start_ip_int"] <= address <= r["end_ip_int"]]
        want = min(inside, key=rank) if inside else None
        assert got.get(address) == (want and tuple(want[c] for c in ("city", "region", "country", "timezone")))


def test_second_refresh_and_upsert_change_nothing(spark, tiny, work):
    for name, job in (("refresh", upkeep.refresh_enhanced_locations), ("upsert", upkeep.upsert_enhanced_from_feed)):
        first = Counter(map(tuple, job(spark, tiny, work_dir=f"{work}/{name}").collect()))
        if name == "refresh":
            link_other_tables(spark, tiny, f"{work}/{name}", ["ip_locations"])
        else:
            link_other_tables(spark, tiny, f"{work}/{name}", ["ip_locations", "feed_logs"])
        again = Counter(map(tuple, job(spark, f"{work}/{name}", work_dir=f"{work}/{name}2").collect()))
        added = again - first
        assert not first - again and all(None in (row[1], row[2], row[3]) for row in added)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_erased_gamers_do_not_come_back(spark, tiny, odd, work, table_set):
    source = tiny if table_set == "sf0.001" else odd
    names = [" QA Probe user", "grindbot_prime"]
    wanted = {n.strip(" ").upper() for n in names}

    def gone(rec):
        login = rec.get("user_login") if isinstance(rec, dict) else None
        return isinstance(login, str) and login.strip(" ").upper() in wanted

    got = {r.table_name: (r.rows_removed, r.rows_left) for r in upkeep.erase_gamers(spark, source, names, work).collect()}
    for table in ("game_logs", "feed_logs"):
        flags = [gone(json.loads(v)) if (v := value(text)) else False for text in column(source, table)]
        assert got[table] == (sum(flags), len(flags) - sum(flags))
    records = [rec for _, _, recs in python_files(source) if recs for rec in recs]
    assert got["log_files"] == (sum(map(gone, records)), len(records) - sum(map(gone, records))) and got["log_files"][0] > 0
    gamers = column(source, "logs_enhanced", "gamer_name")
    assert got["logs_enhanced"][0] == sum(g is not None and g.strip(" ").upper() in wanted for g in gamers)
    left = Counter(value(r.record) for r in staging.scan_json(spark.read.parquet(f"{work}/log_files.parquet")).collect())
    assert left == Counter(json.dumps(rec, sort_keys=True) for rec in records if not gone(rec))
    assert all(r.rows_removed == 0 for r in upkeep.erase_gamers(spark, work, names, f"{work}/again").collect())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_records_traced_and_raw_table_repaired(spark, tiny, odd, work, table_set):
    source = tiny if table_set == "sf0.001" else odd
    files = {name: [json.dumps(rec, sort_keys=True) for rec in recs] for name, _, recs in python_files(source) if recs is not None}
    in_files = Counter(v for values in files.values() for v in values)
    feed = [value(text) for text in column(source, "feed_logs")]
    in_feed = Counter(v for v in feed if v is not None)
    typed = staged_files.stage_scan_lineage(spark, source).collect()
    keys = {tuple(r) for r in spark.read.parquet(f"{source}/logs_enhanced.parquet").select(*EVENT_KEY).collect() if None not in tuple(r)}
    known = Counter(r.log_file_name for r in typed if (r.user_login, r.datetime_iso8601, r.user_event) in keys)
    want = {
        name: (len(v), sum(x in in_feed for x in v), sum(in_feed[x] > in_files[x] for x in v), known[name]) for name, v in files.items()
    }
    traced = layers.trace_files_through_layers(spark, source, f"{work}/trace").collect()
    assert {r.file_name: (r.records, r.in_raw, r.surplus_raw, r.in_enhanced) for r in traced} == want

    repaired = Counter(value(r.raw_log) for r in layers.repair_feed_logs(spark, source, work_dir=work).collect())
    assert repaired == in_files + Counter(v for v in feed if v not in in_files)
    link_other_tables(spark, source, work, ["log_files", "logs_enhanced"])
    for r in layers.trace_files_through_layers(spark, work, f"{work}/trace2").collect():
        assert r.loaded and r.in_raw == r.records and r.surplus_raw == 0
    assert staged_files.copy_into_incremental(spark, work).count() == 0


def test_catching_up_loads_due_files_once_even_after_a_crash(spark, work, monkeypatch):
    day = lambda n: dt.datetime(2025, 3, n, tzinfo=UTC)
    bodies = {"f/old.json": "a", "f/rewritten.json": "b", "f/missed.json": "c", "f/failed.json": "d", "g/other.json": "e"}
    files = [(name, day(5), json.dumps([record(who, "1.0.0.1"), record(None, "1.0.0.2")]).encode()) for name, who in bodies.items()]
    past = [("f/old.json", day(5), "LOADED"), ("f/rewritten.json", day(4), "LOADED"), ("f/failed.json", day(5), "LOAD_FAILED")]
    entries = spark.createDataFrame([(n, t, t, s, 0, 0, None) for n, t, s in past], loading.HISTORY_SCHEMA)
    target, history = f"{work}/enhanced", f"{work}/history"
    old = enrich(spark.createDataFrame([], "ip_address string, user_login string, user_event string, datetime_iso8601 timestamp_ntz"), locations(spark))
    loading.start_history(entries, history, old.select(*ENHANCED_COLUMNS), target)

    def run(number, prefix="f/"):
        upkeep.catch_up(staged(spark, [*files, ("f/bad.json", day(5), b"[1")]), locations(spark), target, history, f"{work}/s{number}", day(6), prefix)
        return sorted(str(r.gamer_name) for r in loading.read_loaded(spark, target, history).collect())

    def stop(*args):
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_log_batch", stop)
        with pytest.raises(RuntimeError):
            run(0)
    assert run(1) == run(2) == ["None"] * 3 + ["b", "c", "d"]
    assert run(3, "") == ["None"] * 4 + ["b", "c", "d", "e"]
    assert {r.file_name for r in loading.read_history(spark, history).where("status = 'LOADED'").collect()} == set(bodies)


@pytest.mark.parametrize("k", [3, 40])
def test_anonymous_copy_shows_no_place_of_few_gamers(spark, odd, work, k):
    rows = pq.read_table(f"{odd}/logs_enhanced.parquet").to_pylist()
    shown = [[r["country"], r["region"], r["city"]] for r in rows]

    def small():
        there = {}
        for r, place in zip(rows, shown):
            there.setdefault(tuple(place), set()).add(r["gamer_name"])
        return {place for place, names in there.items() if len(names - {None}) < k}

    for lost in (2, 1, 0):
        few = small()
        for place in shown:
            if tuple(place) in few and all(v is None for v in place[lost + 1 :]):
                place[lost] = None
    few = {p for p in small() if p == (None, None, None)}
    want = Counter((r["game_event_name"], *p, r["dow_name"], r["tod_name"]) for r, p in zip(rows, shown) if tuple(p) not in few)
    copy = gamers.anonymise_enhanced_logs(spark, odd, k, "made-up secret", work).collect()
    assert Counter((r.game_event_name, r.country, r.region, r.city, r.dow_name, r.tod_name) for r in copy) == want
    names = {r["gamer_name"] for r, p in zip(rows, shown) if tuple(p) not in few}
    assert len({r.gamer_id for r in copy}) == len(names) and not {r.gamer_id for r in copy} - {None} & names
