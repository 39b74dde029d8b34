"""The nearest row in time equals a search through all rows of the group."""

from __future__ import annotations

import datetime as dt
import random

from embertrail.operators.nearest import nearest_in_time

START = dt.datetime(2025, 1, 1)


def test_nearest_agrees_with_a_full_search(spark, work):
    draw = random.Random(5)
    # Few distinct times, up to days apart, so that ties and long empty spans occur.
    times = [START + dt.timedelta(minutes=20 * draw.choice([draw.randrange(12), draw.randrange(300)])) for _ in range(400)]
    groups = ["a", "a", "a", "b", "only asked", None]
    asked = [(draw.choice(groups), draw.choice([*times, None])) for _ in range(600)] * 2
    known = [(draw.choice([*groups[:4], "only known", None]), draw.choice(times[:60]), (draw.randrange(9),)) for _ in range(90)]
    got = nearest_in_time(
        spark.createDataFrame(asked, "who string, at timestamp_ntz"),
        spark.createDataFrame(known, "who string, at timestamp_ntz, value struct<n:int>"),
        "who", "at", f"{work}/instants",
    ).collect()  # One row for each distinct question with an answer.
    want = {}
    for who, at in set(asked):
        there = [(abs(at - t), t, n) for g, t, (n,) in known if g == who] if who and at else []
        if there:
            want[who, at] = min(there)[1:]
    assert {(r.who, r["at"]): (r.nearest["at"], r.nearest.value.n) for r in got} == want
    assert len(got) == len(want) > 100


def test_nothing_known_gives_nothing(spark, work):
    asked = spark.createDataFrame([("a", START)], "who string, at timestamp_ntz")
    known = spark.createDataFrame([], "who string, at timestamp_ntz, value struct<n:int>")
    assert nearest_in_time(asked, known, "who", "at", f"{work}/instants").isEmpty()
