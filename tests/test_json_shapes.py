"""Keys and value types by month, against a walk through the same records in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest

from embertrail.operators.json_shapes import schema_history
from tests.test_upkeep import column, value

# Made-up records: nested, repeated, odd keys, other values than objects, and texts that are not valid JSON.
RECORDS = [
    '{"datetime_iso8601": "2025-01-31 23:59:59", "a/b~c": 1, "": null, "*": [1, "x", 2.5, null, [], {"k": true}]}',
    '{"*": {"k": 123456789012345678901234567890123456789012345, "é": {"é": false}}, "datetime_iso8601": "2025-01-01T00:00:00Z"}',
    '{"datetime_iso8601": "2025-02-01 00:00:00", "a": 1e3, "A": "x", "ARRAY<": "OBJECT"}',
    '{"A":"x","ARRAY<":"OBJECT","a":7,"datetime_iso8601":"2025-02-01 00:00:00"}',
    '{"datetime_iso8601": 5, "a": true}',
    "[]", '[{"a": 1}, {"a": 2}, {"a": "b"}]', "{}", "null", "1", "-0.5", '"text"', "true",
    '{"a": 1, "a": 2}', "{} {}", '{"a": 010}', "", "not json", None,
]


def walk(found, path, item):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    found.add((path, kinds[type(item)]))
    if isinstance(item, dict):
        for key, inner in item.items():
            walk(found, path + "/" + key.replace("~", "~0").replace("/", "~1"), inner)
    if isinstance(item, list):
        for inner in item:
            walk(found, path + "/*", inner)


def expected(texts):
    counts, totals = Counter(), Counter()
    for text in texts:
        plain = None if text is None or re.search(r": 0\d", text) else value(text)
        found, month = set(), None
        if plain is None:
            found.add(("", "invalid"))
        else:
            item = json.loads(plain)
            walk(found, "", item)
            time = item.get("datetime_iso8601") if isinstance(item, dict) else None
            if isinstance(time, str) and re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?", time):
                try:
                    month = dt.datetime.fromisoformat(time[:19]).date().replace(day=1)
                except ValueError:
                    pass
        totals[month] += 1
        counts.update((month, *one) for one in found)
    return {key: (n, n / totals[key[0]]) for key, n in counts.items()}


def test_every_value_at_any_depth_counts_once_a_record(spark):
    got = schema_history(spark.createDataFrame([(r,) for r in RECORDS], "raw_log string")).collect()
    assert {(r.month, r.path, r.json_type): (r.records, r.share) for r in got} == expected(RECORDS)
    assert len(got) == len(expected(RECORDS))
    assert schema_history(spark.createDataFrame([], "raw_log string")).isEmpty()
