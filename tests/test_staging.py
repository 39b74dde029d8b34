"""Staged-file reading: strict JSON rule, positions, rejects, line scans, loads."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from embertrail.plans import upkeep
from embertrail.sources import loading, staging

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
RECORDS = [{"ip_address": f"1.2.3.{i}", "user_login": f"gamer_{i}", "user_event": "login",
            "datetime_iso8601": f"2025-01-01 00:00:0{i % 10}.000"} for i in range(10)]


def files_df(spark, rows):
    data = [(name, T0 + dt.timedelta(minutes=i), body) for i, (name, body) in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, last_modified timestamp, body binary")


def crafted_files():
    array = json.dumps(RECORDS).encode()
    pretty = json.dumps(RECORDS, indent=2).encode()
    return [
        ("feed/a.json", array),
        ("feed/pretty.json", pretty),
        ("feed/b.json.gz", gzip.compress(array)),
        ("feed/empty.json", b"[]"),
        ("feed/lone.json", json.dumps(RECORDS[0]).encode()),
        ("feed/nd.json", b"\n".join(json.dumps(r).encode() for r in RECORDS[:3])),
        ("feed/dup.json", b'[{"a":1,"a":2}]'),
        ("feed/octal.json", b'[{"a":010}]'),
        ("feed/truncated.json", array[:-5]),
        ("feed/bad_utf8.json", b'[{"a":"\xff\xfe"}]'),
        ("feed/bad.json.gz", b"not gzip at all"),
        ("feed/with space+plus.json", json.dumps(RECORDS[:2]).encode()),
        ("feed/unicode.json", json.dumps([{"user_login": "Ærøskøbing 名前 🎮", "k": "aé"}], ensure_ascii=False).encode()),
    ]


def test_records_and_positions(spark):
    out = staging.scan_json(files_df(spark, crafted_files()))
    counts = {r.file_name: r.c for r in out.groupBy("file_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {
        "feed/a.json": 10,
        "feed/pretty.json": 10,
        "feed/b.json.gz": 10,
        "feed/lone.json": 1,
        "feed/with space+plus.json": 2,
        "feed/unicode.json": 1,
    }
    positions = sorted(r.position for r in out.where(F.col("file_name") == "feed/b.json.gz").collect())
    assert positions == list(range(1, 11))
    by_pos = {r.position: json.loads(r.record) for r in out.where(F.col("file_name") == "feed/a.json").collect()}
    assert by_pos == {i + 1: rec for i, rec in enumerate(RECORDS)}
    uni = json.loads(out.where(F.col("file_name") == "feed/unicode.json").first().record)
    assert uni == {"user_login": "Ærøskøbing 名前 🎮", "k": "aé"}


def test_rejected_files_and_reasons(spark):
    parsed = staging.parsed_files(files_df(spark, crafted_files()))
    rejected = {r.file_name: r.reason for r in staging.rejected_files(parsed).collect()}
    assert set(rejected) == {
        "feed/nd.json", "feed/dup.json", "feed/octal.json", "feed/truncated.json", "feed/bad_utf8.json", "feed/bad.json.gz",
    }
    assert rejected["feed/bad.json.gz"] == staging.REASON_GZIP
    assert rejected["feed/bad_utf8.json"] == staging.REASON_UTF8
    assert rejected["feed/nd.json"] == staging.REASON_JSON


def test_splitting_accepts_no_more_than_a_whole_parse(spark, monkeypatch):
    expected = [r.file_name for r in staging.rejected_files(staging.parsed_files(files_df(spark, crafted_files()))).collect()]
    monkeypatch.setattr(staging, "LARGE_TEXT_BYTES", 0)
    split = staging.parsed_files(files_df(spark, crafted_files()))
    assert [r.file_name for r in staging.rejected_files(split).collect()] == expected
    test_records_and_positions(spark)


def test_long_integers_keep_their_digits(spark, work):
    long = 12345678901234567890123456789012345678901
    records = [{"id": long, "user_login": "a"}, {"user_login": "b", "id": [-long, {"x": 10**38 - 1}]}, {"user_login": "c"}]
    body = json.dumps(records, indent=1).encode()
    files = files_df(spark, [("l/plain.json", body), ("l/packed.json.gz", gzip.compress(body)), ("l/lone.json", str(long).encode()), ("l/bad.json", body + b"]")])
    got = {(r.file_name, r.position): json.loads(r.record) for r in staging.scan_json(files).collect()}
    want = {(name, i + 1): rec for name in ("l/plain.json", "l/packed.json.gz") for i, rec in enumerate(records)}
    assert got == want | {("l/lone.json", 1): long}
    left = staging.scan_json(upkeep.erased_files(files, ["B"])).collect()
    assert {(r.file_name, r.position): json.loads(r.record) for r in left if r.file_name != "l/lone.json"} == {
        (name, i + 1): rec for name in ("l/plain.json", "l/packed.json.gz") for i, rec in enumerate([records[0], records[2]])
    }
    loading.copy_into_raw(files, f"{work}/raw", f"{work}/history", f"{work}/staging", dt.datetime(2025, 1, 1))
    loaded = [json.loads(r.raw_log) for r in loading.read_loaded(spark, f"{work}/raw", f"{work}/history").collect()]
    assert sorted(map(str, loaded)) == sorted(map(str, [*records, *records, long]))


@pytest.mark.parametrize("text", ["[]", " [ 1 , [2,3],{\"a\":\"],[\"} ]\n", '["x"]', "[1,]", "[1", "[1] 2", "[,1]", "{}", "", "[1 2]"])
def test_array_elements_agree_with_a_whole_parse(text):
    try:
        value = json.loads(text)
    except ValueError:
        value = None
    found = staging._array_elements(text)
    if not text.strip().startswith("["):
        assert found == [text]
    else:
        assert (None if found is None else [json.loads(element) for element in found]) == value


def test_lineage_types_fields_without_filtering(spark):
    records = [
        {"agent": "x", "user_login": "legacy"},
        {"ip_address": 5, "datetime_iso8601": 1737217199, "user_event": None},
        {"datetime_iso8601": "2025-01-06T01:42:04.161Z", "user_login": "Upper "},
        ["not", "an", "object"],
    ]
    df = files_df(spark, [("f.json", json.dumps(records).encode())])
    rows = sorted(staging.scan_lineage(df, dt.datetime(2025, 1, 1, 12, 0, 0, 987654, tzinfo=dt.timezone.utc)).collect(),
                  key=lambda r: r.log_file_row_id)
    assert [r.log_file_row_id for r in rows] == [1, 2, 3, 4]
    assert {r.load_ltz for r in rows} == {dt.datetime(2025, 1, 1, 12, 0, 0)}
    assert rows[0].user_login == "legacy"
    assert (rows[1].ip_address, rows[1].datetime_iso8601, rows[1].user_event) == ("5", None, None)
    assert rows[2].datetime_iso8601 == dt.datetime(2025, 1, 6, 1, 42, 4, 161000) and rows[2].user_login == "Upper "
    assert (rows[3].user_login, rows[3].ip_address, rows[3].datetime_iso8601) == (None, None, None)


def test_scan_default_lines(spark):
    body = b'first,second\r\nno comma here\n\n"quoted, kept",x\nlast line\r'
    lines = staging.scan_default(files_df(spark, [("x.txt", body), ("empty.txt", b""), ("lf.txt", b"\n"),
                                                  ("bad.txt", b"\xff\n"), ("z.txt.gz", gzip.compress(b"a,b\nc\n"))]))
    got = sorted((r.file_name, r.line_no, r.field1) for r in lines.collect())
    assert got == [
        ("lf.txt", 1, ""),
        ("x.txt", 1, "first"),
        ("x.txt", 2, "no comma here"),
        ("x.txt", 3, ""),
        ("x.txt", 4, '"quoted'),
        ("x.txt", 5, "last line\r"),
        ("z.txt.gz", 1, "a"),
        ("z.txt.gz", 2, "c"),
    ]


def _python_records(tables_dir):
    """Read every staged file with Python's gzip and json modules (duplicate keys rejected)."""

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    out = []
    for row in pq.read_table(f"{tables_dir}/log_files.parquet").to_pylist():
        body = row["body"]
        try:
            if row["file_name"].endswith(".gz"):
                body = gzip.decompress(body)
            value = json.loads(body.decode("utf-8"), object_pairs_hook=no_duplicates)
        except (OSError, EOFError, UnicodeDecodeError, ValueError):
            continue
        items = value if isinstance(value, list) else [value]
        out += [(row["file_name"], i + 1, json.dumps(item, sort_keys=True)) for i, item in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_scan_json_matches_python_reader(spark, table_set):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{table_set}"
    files = spark.read.parquet(f"{tables_dir}/log_files.parquet")
    got = sorted((r.file_name, r.position, json.dumps(json.loads(r.record), sort_keys=True))
                 for r in staging.scan_json(files).collect())
    assert got == _python_records(tables_dir)


def test_read_stage_keeps_names(spark, work):
    stage = os.path.join(work, "stage")
    for name, body in [("feed/2024/a b+c.json", b"[1]"), ("feed/2025/x.json.gz", gzip.compress(b"[2,3]"))]:
        path = os.path.join(stage, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(body)
    listed = staging.read_stage(spark, stage)
    assert sorted(r.file_name for r in listed.collect()) == ["feed/2024/a b+c.json", "feed/2025/x.json.gz"]
    assert sorted((r.file_name, r.record) for r in staging.scan_json(listed).collect()) == [
        ("feed/2024/a b+c.json", "1"), ("feed/2025/x.json.gz", "2"), ("feed/2025/x.json.gz", "3"),
    ]


def test_load_history_and_incremental_rerun(spark, work):
    files = files_df(spark, crafted_files())
    raw, history, clock = f"{work}/raw", f"{work}/history", dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    first = loading.copy_into_raw(files, raw, history, f"{work}/stage1", clock)
    assert first.count() == 34
    hist = {r.file_name: r for r in spark.read.parquet(history).collect()}
    assert len(hist) == len(crafted_files())
    assert hist["feed/a.json"].status == "LOADED" and hist["feed/a.json"].rows_loaded == 10
    assert hist["feed/dup.json"].status == "LOAD_FAILED" and hist["feed/dup.json"].rows_loaded == 0
    assert hist["feed/dup.json"].first_error == staging.REASON_JSON
    again = loading.copy_into_incremental(files, spark.read.parquet(history), raw, history, f"{work}/stage2", clock)
    assert again.count() == 0
    assert spark.read.parquet(raw).count() == 34


def test_insert_json_records_is_all_or_nothing(spark, work):
    raw = f"{work}/raw"
    spark.createDataFrame([("{}",)], "raw_log string").write.parquet(raw)
    # Made-up test events, not real player data.
    good = ['{"user_login":"made-up tester","user_event":"trial"}', ' [1, 2] ']
    with pytest.raises(ValueError):
        loading.insert_json_records(spark, good + ['{"a":1,"a":2}'], raw)
    assert spark.read.parquet(raw).count() == 1
    loading.insert_json_records(spark, good, raw)
    got = sorted(json.dumps(json.loads(r.raw_log), sort_keys=True) for r in spark.read.parquet(raw).collect())
    want = sorted(json.dumps(v, sort_keys=True) for v in [{}, [1, 2], {"user_event": "trial", "user_login": "made-up tester"}])
    assert got == want


def test_incremental_load_takes_a_new_file_only(spark, work):
    first = files_df(spark, crafted_files()[:3])
    raw, history, clock = f"{work}/raw", f"{work}/history", dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    loading.copy_into_raw(first, raw, history, f"{work}/s1", clock)
    grown = files_df(spark, crafted_files()[:3] + [("feed/new.json", json.dumps(RECORDS[:4]).encode())])
    added = loading.copy_into_incremental(grown, spark.read.parquet(history), raw, history, f"{work}/s2", clock)
    assert added.count() == 4
    assert spark.read.parquet(raw).count() == 34


def test_listing_a_directory_reads_no_contents(spark, work):
    stage = os.path.join(work, "stage")
    os.makedirs(os.path.join(stage, "feed"))
    for name, body in [("feed/a.json", b"[1,2]"), ("feed/b.json.gz", gzip.compress(b"[3]"))]:
        with open(os.path.join(stage, name), "wb") as handle:
            handle.write(body)
    listed = staging.list_files(staging.read_stage(spark, stage), "feed/a")
    assert [(r.file_name, r.size) for r in listed.collect()] == [("feed/a.json", 5)]
    read_schema = listed._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[1].splitlines()[0]
    assert "content" not in read_schema and "length" in read_schema


def _python_lines(tables_dir):
    out = []
    for row in pq.read_table(f"{tables_dir}/log_files.parquet").to_pylist():
        body = row["body"]
        try:
            if row["file_name"].endswith(".gz"):
                body = gzip.decompress(body)
            text = body.decode("utf-8")
        except (OSError, EOFError, UnicodeDecodeError):
            continue
        pieces = text.split("\n")
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        for i, line in enumerate(pieces):
            if line.endswith("\r") and i < len(text.split("\n")) - 1:
                line = line[:-1]
            out.append((row["file_name"], i + 1, line.split(",", 1)[0]))
    return sorted(out)


def test_scan_default_matches_python_lines(spark, sf001):
    files = spark.read.parquet(f"{sf001}/log_files.parquet")
    got = sorted((r.file_name, r.line_no, r.field1) for r in staging.scan_default(files).collect())
    assert got == _python_lines(sf001)


def _strict_pairs(pairs):
    """Object hook that rejects duplicate keys, as the strict reading rule does."""
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _python_time(value):
    import re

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


def _python_text(record, key):
    if not isinstance(record, dict) or record.get(key) is None:
        return None
    value = record[key]
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def test_lineage_scan_matches_python(spark, sf001):
    files = spark.read.parquet(f"{sf001}/log_files.parquet")
    got = Counter(tuple(r) for r in staging.scan_lineage(files, T0).drop("load_ltz").collect())
    want = []
    for row in pq.read_table(f"{sf001}/log_files.parquet").to_pylist():
        body = row["body"]
        try:
            if row["file_name"].endswith(".gz"):
                body = gzip.decompress(body)
            value = json.loads(body.decode("utf-8"), object_pairs_hook=_strict_pairs)
        except (OSError, EOFError, UnicodeDecodeError, ValueError):
            continue
        for i, rec in enumerate(value if isinstance(value, list) else [value]):
            want.append((
                row["file_name"], i + 1, _python_time(rec.get("datetime_iso8601") if isinstance(rec, dict) else None),
                _python_text(rec, "user_event"), _python_text(rec, "user_login"), _python_text(rec, "ip_address"),
            ))
    assert got == Counter(want)
