"""Load jobs against a pure-Python reading of the staged files and load history."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from embertrail.operators.enrich import enrich
from embertrail.operators.views import view_logs_current
from embertrail.plans import enhanced, staged_files
from embertrail.streaming import change_feed

UTC = dt.timezone.utc


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def python_files(tables_dir):
    """(name, last_modified, records or None when rejected) for every staged file."""
    out = []
    for row in pq.read_table(f"{tables_dir}/log_files.parquet").to_pylist():
        body, records = row["body"], None
        try:
            if row["file_name"].endswith(".gz"):
                body = gzip.decompress(body)
            value = json.loads(body.decode("utf-8"), object_pairs_hook=_no_duplicates)
            records = value if isinstance(value, list) else [value]
        except (OSError, EOFError, UnicodeDecodeError, ValueError):
            pass
        out.append((row["file_name"], row["last_modified"], records))
    return out


def loaded_names(tables_dir):
    history = pq.read_table(f"{tables_dir}/load_history.parquet").to_pylist()
    return {h["file_name"] for h in history if h["status"] == "LOADED"}


def canon(text):
    return json.dumps(json.loads(text), sort_keys=True)


@pytest.fixture(scope="module")
def files001(sf001):
    return python_files(sf001)


def test_copy_into_raw_loads_every_accepted_record(spark, sf001, files001):
    got = Counter(canon(r.raw_log) for r in staged_files.copy_into_raw(spark, sf001).collect())
    want = Counter(json.dumps(rec, sort_keys=True) for _, _, recs in files001 if recs for rec in recs)
    assert got == want


def test_copy_into_raw_prefix(spark, sf001, files001):
    prefix = "feed/2025/01/"
    got = staged_files.copy_into_raw(spark, sf001, prefix=prefix).count()
    assert got == sum(len(recs) for name, _, recs in files001 if recs and name.startswith(prefix))


def test_incremental_load_takes_unloaded_files_only(spark, sf001, files001):
    done = loaded_names(sf001)
    got = Counter(canon(r.raw_log) for r in staged_files.copy_into_incremental(spark, sf001).collect())
    want = Counter(json.dumps(rec, sort_keys=True) for name, _, recs in files001 if recs and name not in done for rec in recs)
    assert got == want and sum(want.values()) > 0


def test_transform_load_keys(spark, sf001, files001):
    done = loaded_names(sf001)
    got = Counter((r.log_file_name, r.log_file_row_id) for r in staged_files.copy_into_transform(spark, sf001).collect())
    want = Counter((name, i + 1) for name, _, recs in files001 if recs and name not in done for i in range(len(recs)))
    assert got == want


def test_quarantine_lists_rejected_files(spark, sf001, files001):
    got = {r.file_name for r in staged_files.quarantine_malformed_files(spark, sf001).collect()}
    assert got == {name for name, _, recs in files001 if recs is None}


@pytest.mark.parametrize("offset", [change_feed.DEFAULT_OFFSET, dt.datetime(2025, 3, 25, tzinfo=UTC)])
def test_change_feed_read_keys(spark, sf001, files001, offset):
    got = Counter((r.log_file_name, r.log_file_row_id) for r in change_feed.change_feed_read(spark, sf001, offset).collect())
    want = Counter(
        (name, i + 1)
        for name, modified, recs in files001
        if recs and modified.replace(tzinfo=UTC) > offset
        for i in range(len(recs))
    )
    assert got == want


def test_load_and_build_equals_enriching_the_records(spark, sf001, files001):
    got = Counter(tuple(r) for r in staged_files.load_and_build_enhanced(spark, sf001).collect())
    raw = spark.createDataFrame(
        [(json.dumps(rec),) for _, _, recs in files001 if recs for rec in recs], "raw_log string"
    )
    want = Counter(tuple(r) for r in enrich(view_logs_current(raw), spark.read.parquet(f"{sf001}/ip_locations.parquet")).collect())
    assert got == want


def test_periodic_load_then_merge(spark, sf001, files001):
    got = Counter(tuple(r) for r in staged_files.periodic_load_then_merge(spark, sf001).collect())
    done = loaded_names(sf001)
    new_raw = spark.createDataFrame(
        [(json.dumps(rec),) for name, _, recs in files001 if recs and name not in done for rec in recs], "raw_log string"
    )
    raw = spark.read.parquet(f"{sf001}/game_logs.parquet").unionByName(new_raw)
    target = spark.read.parquet(f"{sf001}/logs_enhanced.parquet")
    source = enrich(view_logs_current(raw), spark.read.parquet(f"{sf001}/ip_locations.parquet"))
    keys = ["gamer_name", "game_event_utc", "game_event_name"]
    new = source.join(target.select(*keys).distinct(), keys, "left_anti").withColumn(
        "game_event_ltz", F.lit(None).cast("timestamp_ntz")
    ).select(*target.columns)
    want = Counter(tuple(r) for r in target.unionByName(new).collect())
    assert got == want


@pytest.mark.parametrize("job, key", [("approx_distinct_gamers_by_country", "country"), ("approx_daily_active_gamers", "event_date")])
def test_approximate_distinct_counts_within_five_percent(spark, sf001, job, key):
    est = {r[key]: r.gamers_estimate for r in getattr(enhanced, job)(spark, sf001).collect()}
    table = spark.read.parquet(f"{sf001}/logs_enhanced.parquet")
    group = F.col("country") if key == "country" else F.to_date("game_event_utc")
    exact = {r.k: r.n for r in table.groupBy(group.alias("k")).agg(F.countDistinct("gamer_name").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_late_events_by_file_matches_python(spark, sf001, files001):
    import re

    def event_time(value):
        if not isinstance(value, str):
            return None
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(?:Z|[+-]\d{2}:\d{2})?", value, re.ASCII)
        if not m:
            return None
        try:
            base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return base.replace(microsecond=int((m.group(3) or "0")[:6].ljust(6, "0")))

    want = {}
    for name, modified, recs in files001:
        if not recs:
            continue
        landed = modified.replace(tzinfo=None) if modified.tzinfo is None else modified.astimezone(UTC).replace(tzinfo=None)
        lags = []
        for rec in recs:
            t = event_time(rec.get("datetime_iso8601")) if isinstance(rec, dict) else None
            if t is not None and t < landed - dt.timedelta(minutes=10):
                lags.append((int((landed - t).total_seconds()), t))
        if lags:
            want[name] = (len(recs), len(lags), min(t for _, t in lags), max(l for l, _ in lags))
    got = {r.file_name: (r.records, r.late_records, r.oldest_late_event, r.max_lag_seconds)
           for r in staged_files.late_events_by_file(spark, sf001).collect()}
    assert got == want and len(want) > 0
