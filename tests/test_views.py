"""Typed views over raw records: feed filter, fields, renaming, registration."""

from __future__ import annotations

import datetime as dt

from embertrail.operators import views


def raw(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "raw_log string")


def test_current_feed_keeps_missing_and_null_agent_only(spark):
    texts = [
        '{"user_login":"a","ip_address":"1.2.3.4"}',
        '{"user_login":"b","agent":null}',
        '{"user_login":"c","agent":""}',
        '{"user_login":"d","agent":"VRKit/3.2"}',
        '{"user_login":"e","agent":{"k":1}}',
        '["user_login"]',
        "not json",
    ]
    current = views.view_logs_current(raw(spark, texts))
    assert sorted(str(r.user_login) for r in current.collect()) == ["None", "None", "a", "b"]
    legacy = views.view_logs_legacy(raw(spark, texts))
    assert legacy.count() == len(texts)
    assert {r.user_login: r.agent for r in legacy.collect() if r.user_login} == {
        "a": None, "b": None, "c": "", "d": "VRKit/3.2", "e": '{"k":1}',
    }


def test_unparseable_legacy_time_is_null_not_an_error(spark):
    texts = ['{"agent":"x","datetime_iso8601":"yesterday"}', '{"agent":"x","datetime_iso8601":1737217199}',
             '{"datetime_iso8601":"2024-13-02 10:00:00.000"}', '{"datetime_iso8601":"2025-01-01 00:00:00.000"}']
    legacy = views.view_logs_legacy(raw(spark, texts)).collect()
    assert [r.datetime_iso8601 for r in legacy] == [None, None, None, dt.datetime(2025, 1, 1)]


def test_text_values_pass_unchanged(spark):
    texts = ['{"user_login":" Ærø名 🎮 ","user_event":"Match_End","ip_address":" 1.2.3.4"}']
    row = views.view_logs_current(raw(spark, texts)).first()
    assert (row.user_login, row.user_event, row.ip_address) == (" Ærø名 🎮 ", "Match_End", " 1.2.3.4")


def test_renamed_view_and_login_search(spark):
    texts = ['{"user_login":"otter_1"}', '{"user_login":"Otter"}', '{"user_login":"sea otter "}', '{"user_event":"x"}']
    renamed = views.view_logs_current(raw(spark, texts), columns=["ev", "login", "t", "ip", "payload"])
    assert renamed.columns == ["ev", "login", "t", "ip", "payload"]
    found = views.filter_like_login(views.view_logs_current(raw(spark, texts)), "otter")
    assert sorted(r.user_login for r in found.collect()) == ["otter_1", "sea otter "]
    ordered = [r.user_login for r in views.order_by_login(views.view_logs_current(raw(spark, texts))).collect()]
    assert ordered == ["Otter", "otter_1", "sea otter ", None]


def test_key_with_dot_is_literal(spark):
    texts = ['{"a.b":"literal","a":{"b":"nested"}}']
    assert views.variant_get_by_key(raw(spark, texts), "a.b").first().value == "literal"
    assert views.variant_get_by_key(raw(spark, texts), "a").first().value == '{"b":"nested"}'


def test_view_plan_has_no_python(spark):
    plan = views.view_logs_current(raw(spark, ['{"a":1}']))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def _python_strict(text):
    import json

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def reject(name):
        raise ValueError(name)

    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_constant=reject)
    except ValueError:
        return False, None
    return True, sorted(value) if isinstance(value, dict) else None


def test_parse_json_column_matches_python(spark, sf001):
    table = spark.read.parquet(f"{sf001}/game_logs.parquet")
    # Made-up broken records added to the real ones.
    extra = raw(spark, ['{"a":1,"a":2}', '{"a":01}', '{"a":1} x', "NaN", '{"a":NaN}', "  [1] ", '{"é":1,"e":2,"Z":3}'])
    rows = views.parse_json_column(table.unionByName(extra)).collect()
    for r in rows:
        assert (r.is_valid, r.top_keys) == _python_strict(r.raw_log), r.raw_log
    assert sum(not r.is_valid for r in rows) == 5
