"""Column functions: IPv4, event time, strict JSON, field text, local time, labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from embertrail.functions.ip import ip_to_int, ip_to_join_key, parse_ip
from embertrail.functions.json_fields import field_text, is_valid_json, parse_event_time, record_variant, top_level_keys
from embertrail.functions.localtime import (
    TIME_OF_DAY_LABELS,
    day_name,
    hour_of_day,
    instant_in_zone,
    time_of_day_lookup,
    to_local_time,
)


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


@pytest.mark.parametrize(
    "address, expected_int, expected_key",
    [
        ("100.41.16.160", 1680412832, 1680408576),
        ("196.197.196.255", 3301295359, 3301244928),
        ("0.0.0.0", 0, 0),
        ("255.255.255.255", 4294967295, 4294901760),
        ("10.0.0.0", 167772160, 167772160),
    ],
)
def test_ip_known_values(spark, address, expected_int, expected_key):
    row = one_column(spark, [address]).select(
        ip_to_int(F.col("v")).alias("n"), ip_to_join_key(ip_to_int(F.col("v"))).alias("k"), parse_ip(F.col("v")).alias("p")
    ).first()
    assert (row.n, row.k) == (expected_int, expected_key)
    assert (row.p.host, row.p.family, row.p.ipv4) == (address, 4, expected_int)


@pytest.mark.parametrize(
    "address",
    ["256.1.1.1", "1.2.3", "01.2.3.4", "1.2.3.04", "::1", "2001:db8::1", " 1.2.3.4", "1.2.3.4 ", "1.2.3.4\n",
     "", "unknown", "+1.2.3.4", "1.2.3.-4", "1..2.3", "1.2.3.4.5", "１.2.3.4", None],
)
def test_ip_invalid_gives_null(spark, address):
    row = one_column(spark, [address]).select(ip_to_int(F.col("v")).alias("n"), parse_ip(F.col("v")).alias("p")).first()
    assert row.n is None and row.p is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-10-01 02:54:46.738", dt.datetime(2024, 10, 1, 2, 54, 46, 738000)),
        ("2024-10-01T02:54:46.738Z", dt.datetime(2024, 10, 1, 2, 54, 46, 738000)),
        ("2025-02-04T20:23:32.747+03:00", dt.datetime(2025, 2, 4, 20, 23, 32, 747000)),
        ("2025-02-04 20:23:32-05:30", dt.datetime(2025, 2, 4, 20, 23, 32)),
        ("2025-01-01 00:00:00", dt.datetime(2025, 1, 1)),
        ("2025-01-01 00:00:00.123456789", dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
        ("2025-01-01 00:00:00.1", dt.datetime(2025, 1, 1, 0, 0, 0, 100000)),
        ("2024-02-29 12:00:00", dt.datetime(2024, 2, 29, 12)),
        ("2025-02-30 08:00:00", None),
        ("2024-13-02 10:00:00.000", None),
        ("2024-01-01 24:00:00", None),
        ("31/12/2024 23:10", None),
        ("yesterday", None),
        ("1737217199", None),
        ("", None),
        ("2025-01-01 00:00:00.", None),
        ("2025-01-01 00:00:00.1234567890", None),
        ("2025-01-01 00:00:00123", None),
        ("2025-01-01 00:00:00Z ", None),
        (None, None),
    ],
)
def test_event_time_reading_rule(spark, text, expected):
    got = one_column(spark, [text]).select(parse_event_time(F.col("v")).alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize(
    "text, valid, keys",
    [
        ('{"b":1,"a":2}', True, ["a", "b"]),
        ('  {"a":1}\n ', True, ["a"]),
        ('{"a":1,"a":2}', False, None),
        ('{"a":{"x":1,"x":2}}', False, None),
        ('{"a":010}', False, None),
        ('{"a":-01}', False, None),
        ('{"a":0.5,"b":-0}', True, ["a", "b"]),
        ('{"a":1} {"b":2}', False, None),
        ('{"a":1}\n{"b":2}', False, None),
        ('{"a":1}]', False, None),
        ('{"a":1},"x"', False, None),
        ('{"a":', False, None),
        ("", False, None),
        ("   ", False, None),
        ("[1,2]", True, None),
        ('"text"', True, None),
        ("null", True, None),
        ('{"Zeta":1,"alpha":2,"Ä":3}', True, ["Zeta", "alpha", "Ä"]),
    ],
)
def test_strict_json(spark, text, valid, keys):
    row = one_column(spark, [text]).select(
        is_valid_json(F.col("v")).alias("ok"), top_level_keys(record_variant(F.col("v"))).alias("k")
    ).first()
    assert row.ok is valid
    assert row.k == keys


def test_field_text_kinds(spark):
    text = '{"s":"Tëxt \\"q\\" \\u00e9","n":1737217199,"f":1.5,"b":true,"z":null,"o":{"y":[1,2],"x":"v"},"a.b":"dot","e":""}'
    rec = record_variant(F.lit(text))
    row = spark.range(1).select(
        *[field_text(rec, k).alias(k.replace(".", "_")) for k in ["s", "n", "f", "b", "z", "o", "missing", "a.b", "e"]]
    ).first()
    assert row.s == 'Tëxt "q" é'
    assert row.n == "1737217199"
    assert row.f == "1.5"
    assert row.b == "true"
    assert row.z is None and row.missing is None
    assert row.o == '{"x":"v","y":[1,2]}'
    assert row.a_b == "dot"
    assert row.e == ""


def test_field_text_of_non_object_is_null(spark):
    rows = one_column(spark, ['["agent"]', '"agent"', "5", "not json"]).select(
        field_text(record_variant(F.col("v")), "agent").alias("a")
    ).collect()
    assert [r.a for r in rows] == [None, None, None, None]


@pytest.mark.parametrize(
    "utc, zone, local, dow, label",
    [
        ("2024-03-10 08:59:59", "America/Denver", "2024-03-10 01:59:59", "Sun", "Late at night"),
        ("2024-03-10 09:00:00", "America/Denver", "2024-03-10 03:00:00", "Sun", "Toward morning"),
        ("2024-11-03 07:30:00", "America/Denver", "2024-11-03 01:30:00", "Sun", "Late at night"),
        ("2024-11-03 08:30:00", "America/Denver", "2024-11-03 01:30:00", "Sun", "Late at night"),
        ("2025-01-01 00:00:00", "America/Denver", "2024-12-31 17:00:00", "Tue", "Late afternoon"),
        ("2024-01-01 00:15:00", "Asia/Kathmandu", "2024-01-01 06:00:00", "Mon", "Early morning"),
        ("2024-01-01 12:00:00", "Pacific/Funafuti", "2024-01-02 00:00:00", "Tue", "Late at night"),
        ("2024-06-01 12:00:00", "Pacific/Chatham", "2024-06-02 00:45:00", "Sun", "Late at night"),
        ("2024-07-01 12:00:00", "Australia/Sydney", "2024-07-01 22:00:00", "Mon", "Late evening"),
    ],
)
def test_local_time_weekday_and_label(spark, utc, zone, local, dow, label):
    df = spark.createDataFrame([(utc, zone)], "t string, z string").select(
        F.col("t").cast("timestamp_ntz").alias("t"), "z"
    )
    local_col = to_local_time(F.col("t"), F.col("z"))
    lookup = dict(TIME_OF_DAY_LABELS)
    row = df.select(local_col.alias("l"), day_name(local_col).alias("d"), hour_of_day(local_col).alias("h")).first()
    assert row.l == dt.datetime.fromisoformat(local)
    assert row.d == dow
    assert lookup[row.h] == label


def test_local_time_null_inputs(spark):
    df = spark.createDataFrame([(None, "UTC"), ("2024-01-01 00:00:00", None)], "t string, z string")
    rows = df.select(to_local_time(F.col("t").cast("timestamp_ntz"), F.col("z")).alias("l")).collect()
    assert [r.l for r in rows] == [None, None]


def test_unknown_zone_fails(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", "Mars/Olympus")], "t string, z string")
    with pytest.raises(Exception):
        df.select(to_local_time(F.col("t").cast("timestamp_ntz"), F.col("z"))).collect()


def test_instant_in_zone_ignores_session_zone(spark):
    instant = dt.datetime(2024, 11, 3, 8, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "i timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for session_zone in ["UTC", "America/Denver", "Asia/Kathmandu"]:
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            results.append(df.select(instant_in_zone(F.col("i"), F.lit("Asia/Shanghai")).alias("l")).first().l)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results == [dt.datetime(2024, 11, 3, 16, 30)] * 3


def test_time_of_day_lookup_groups(spark):
    tod = time_of_day_lookup(spark)
    assert tod.count() == 24
    assert sorted(r.hour for r in tod.collect()) == list(range(24))
    tod.createOrReplaceTempView("time_of_day_lu_test")
    grouped = {
        r.tod_name: r.hours
        for r in spark.sql(
            "SELECT tod_name, listagg(CAST(hour AS STRING), ',') WITHIN GROUP (ORDER BY hour DESC) AS hours "
            "FROM time_of_day_lu_test GROUP BY tod_name"
        ).collect()
    }
    assert grouped == {
        "Late at night": "2,1,0",
        "Toward morning": "5,4,3",
        "Early morning": "8,7,6",
        "Mid-morning": "10,9",
        "Late morning": "12,11",
        "Early afternoon": "14,13",
        "Mid-afternoon": "16,15",
        "Late afternoon": "18,17",
        "Early evening": "20,19",
        "Late evening": "23,22,21",
    }


def test_trailing_content_cannot_imitate_the_marker(spark):
    import hashlib

    text = '{"a":1}'
    # Made-up adversarial text: it ends the way the wrapper of a shorter text would.
    fake = text + ',"' + hashlib.sha256(text.encode()).hexdigest() + '"] junk'
    rows = one_column(spark, [fake, text]).select(is_valid_json(F.col("v")).alias("ok")).collect()
    assert [r.ok for r in rows] == [False, True]
