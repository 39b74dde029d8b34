"""Property tests: column rules agree with plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from embertrail.functions.ip import ip_to_int
from embertrail.functions.json_fields import is_valid_json, parse_event_time

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def python_event_time(text):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(?:Z|[+-]\d{2}:\d{2})?", text, re.ASCII)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return base.replace(microsecond=int((m.group(3) or "0")[:6].ljust(6, "0")))


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
time_texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.integers(min_value=1, max_value=9999),
    st.sampled_from(["01", "02", "06", "12", "13", "00"]),
    st.sampled_from(["01", "15", "28", "29", "30", "31", "32", "00"]),
    st.sampled_from([" ", "T", "t", "  ", "_"]),
    digits,
    digits,
    digits,
    st.sampled_from(["", ".", ".1", ".123", ".123456", ".1234567", ".123456789", ".1234567890"]),
    st.sampled_from(["", "Z", "+03:00", "-05:30", "+0300", "z", " Z"]),
)


@SETTINGS
@given(st.lists(time_texts | st.text(max_size=30), min_size=50, max_size=120))
def test_event_time_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_event_time(F.col("t")).alias("v")).collect()]
    assert got == [python_event_time(t) for t in texts]


def python_ip(text):
    parts = text.split(".")
    if len(parts) != 4 or not all(re.fullmatch(r"0|[1-9][0-9]{0,2}", p, re.ASCII) and int(p) <= 255 for p in parts):
        return None
    a, b, c, d = (int(p) for p in parts)
    return a * 16777216 + b * 65536 + c * 256 + d


octets = st.sampled_from(["0", "1", "9", "10", "99", "100", "199", "255", "256", "300", "01", "001", "-1", "+1", " 1", "1 ", "", "a"])


@SETTINGS
@given(st.lists(st.lists(octets, min_size=2, max_size=5).map(".".join), min_size=50, max_size=120))
def test_ipv4_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(ip_to_int(F.col("t")).alias("v")).collect()]
    assert got == [python_ip(t) for t in texts]


def python_strict(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def reject(name):
        raise ValueError(name)

    try:
        json.loads(text, object_pairs_hook=pairs, parse_constant=reject)
    except ValueError:
        return False
    return True


fragments = st.sampled_from(
    ['{"a":1}', '{"a":1,"a":2}', "[1,2]", '"s"', "010", "0", "-0.5", "1e5", "true", "null", "{", "}", "[", "]", ",", ":",
     '"k"', " ", "\n", '{"a":{"b":[1,{"c":2}]}}', '{"a":01}', "NaN", '{"x":"\\u00e9"}', '"\\q"', "{}", "[]"]
)


@SETTINGS
@given(st.lists(st.lists(fragments, min_size=1, max_size=4).map("".join), min_size=50, max_size=120))
def test_strict_json_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(is_valid_json(F.col("t")).alias("v")).collect()]
    assert got == [python_strict(t) for t in texts]
