"""Batches survive pauses and crashes; single faulty files or events stop nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from embertrail.functions.json_fields import field_text
from embertrail.operators.geo import overlapping_ranges
from embertrail.plans import staged_files
from embertrail.plans.enhanced import register_table
from embertrail.sources import loading, tables
from embertrail.sources.tables import batch_log, read_batches, write_batch
from embertrail.streaming import change_feed as cf
from embertrail.streaming import jobs
from tests.test_change_feed import UTC, locations, record, staged


def land(stage, name, records, when):
    path = os.path.join(stage, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        json.dump(records, file)
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_unfinished_attempt_is_ignored_and_written_anew(spark, work):
    root, rows = f"{work}/table", spark.range(5)
    rows.write.parquet(f"{root}/batch=1/attempt=abroken")  # an attempt that never reached the log
    assert write_batch(rows, root, "batch", 1)
    assert not write_batch(rows, root, "batch", 1)
    assert read_batches(spark, root, "batch").count() == 5


def test_future_dated_and_empty_files_hide_nothing(spark, work):
    stage = f"{work}/stage"
    land(stage, "a/future.json", [record("a", "1.0.0.1")], dt.datetime(2099, 1, 1, tzinfo=UTC))
    ingest = jobs.file_ingest(spark, stage, work)
    ingest.run_available()
    land(stage, "a/normal.json", [record("b", "1.0.0.2")], dt.datetime(2025, 1, 1, tzinfo=UTC))
    land(stage, "a/empty.json", [], dt.datetime(2025, 1, 2, tzinfo=UTC))
    ingest.run_available()
    assert sorted(r.user_login for r in ingest.typed_rows().collect()) == ["a", "b"]
    status = ingest.status().first()
    assert (status.files_landed, status.files_queued, status.files_in_flight) == (3, 0, 0)


def empty_target(spark, work):
    columns = "ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz, city string, "
    columns += "region string, country string, gamer_ltz_name string, game_event_ltz timestamp_ntz, dow_name string, tod_name string"
    spark.createDataFrame([], columns).write.parquet(f"{work}/seed")
    cf.seed_target(spark, f"{work}/seed", f"{work}/target")
    return f"{work}/target"


def test_crash_before_the_offset_is_stored_repeats_no_row(spark, work):
    target = empty_target(spark, work)
    first = [("a.json", dt.datetime(2025, 3, 2, tzinfo=UTC), json.dumps([record(None, "1.0.0.1")]).encode())]
    cf.merge_pending(spark, staged(spark, first), locations(spark), target, f"{work}/offset", f"{work}/staging")
    # The consumer's own offset file is lost; a further file arrives.
    more = [*first, ("b.json", dt.datetime(2025, 3, 3, tzinfo=UTC), json.dumps([record(None, "1.0.0.2")]).encode())]
    cf.merge_pending(spark, staged(spark, more), locations(spark), target, f"{work}/other", f"{work}/staging")
    assert sorted(r.ip_address for r in cf.enhanced_rows(target, spark).collect()) == ["1.0.0.1", "1.0.0.2"]
    assert batch_log(spark, target).count() == 3


def test_event_in_year_zero_merges(spark, work):
    target = empty_target(spark, work)
    events = [record("a", "1.0.0.1", "0000-01-01 00:00:00"), record("b", "1.0.0.2")]
    files = staged(spark, [("a.json", dt.datetime(2025, 3, 2, tzinfo=UTC), json.dumps(events).encode())])
    assert cf.merge_pending(spark, files, locations(spark), target, f"{work}/offset", f"{work}/staging")
    assert cf.enhanced_rows(target, spark).where("gamer_name IN ('a', 'b')").count() == 2


def test_key_with_both_quotes(spark):
    key = """both ' and " quotes"""
    rows = spark.createDataFrame([(json.dumps({key: 7}),), ("[1]",)], "v string")
    assert [r[0] for r in rows.select(field_text(F.parse_json("v"), key)).collect()] == ["7", None]


def test_ranges_that_differ_by_a_null_column_are_a_pair(spark):
    rows = [("r", 10, 20, None, "Luxembourg"), ("r", 10, 20, "Luxembourg", None)]
    ranges = spark.createDataFrame(rows, "region string, start_ip_int bigint, end_ip_int bigint, city string, country string")
    assert overlapping_ranges(ranges).count() == 1


def test_scan_lists_rejected_files(spark, odd, work):
    staged_files.stage_scan_json(spark, odd, work_dir=f"{work}/scan").count()
    rejected = {r.file_name for r in spark.read.parquet(f"{work}/scan/rejected_files").collect()}
    assert rejected == {r.file_name for r in staged_files.quarantine_malformed_files(spark, odd).collect()} != set()


@pytest.mark.parametrize("load", [staged_files.copy_into_incremental, staged_files.copy_into_transform])
def test_repeat_loads_take_a_prefix(spark, tiny, load):
    name = staged_files.ingest_backlog(spark, tiny).orderBy("file_name").first().file_name
    everything = load(spark, tiny).count()
    assert 0 <= load(spark, tiny, prefix=name).count() < everything


def test_registering_replaces_a_registration_but_no_managed_table(spark, work):
    spark.range(3).write.parquet(f"{work}/first")
    spark.range(5).write.parquet(f"{work}/second")
    register_table(spark, "registered_rows", f"{work}/first")
    assert register_table(spark, "registered_rows", f"{work}/second").count() == 5
    assert spark.read.parquet(f"{work}/first").count() == 3
    spark.sql(f"CREATE DATABASE managed_tables LOCATION '{work}/managed'")
    spark.range(7).write.saveAsTable("managed_tables.rows")
    with pytest.raises(AnalysisException):
        register_table(spark, "managed_tables.rows", f"{work}/first")
    assert spark.table("managed_tables.rows").count() == 7


def test_load_that_stops_before_its_log_entry_repeats_no_row(spark, work, monkeypatch):
    when = dt.datetime(2025, 3, 2, tzinfo=UTC)
    files = staged(spark, [("a.json", when, b'[{"n":1},{"n":2}]'), ("bad.json", when, b"[1")])
    raw, history = f"{work}/raw", f"{work}/history"
    loading.start_history(spark.createDataFrame([], loading.HISTORY_SCHEMA), history)

    def load(number):
        loading.copy_into_incremental(files, loading.read_history(spark, history), raw, history, f"{work}/stage{number}", when)

    def stop(*args):
        raise RuntimeError("stopped between the rows and the log")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_log_batch", stop)
        with pytest.raises(RuntimeError):
            load(1)
    assert loading.read_history(spark, history).count() == 0
    load(2)
    load(3)
    assert loading.read_loaded(spark, raw, history).count() == 2
    entries = [(r.file_name, r.status) for r in loading.read_history(spark, history).collect()]
    assert sorted(entries) == [("a.json", "LOADED"), ("bad.json", "LOAD_FAILED"), ("bad.json", "LOAD_FAILED")]
