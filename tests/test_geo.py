"""Range lookups: bucketed join equals the direct bounds test; overlaps; plans."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from embertrail.operators import geo
from embertrail.operators.enrich import enrich, unlocated_events

LOC_SCHEMA = (
    "start_ip string, end_ip string, start_ip_int bigint, end_ip_int bigint, join_key bigint, "
    "city string, region string, country string, timezone string"
)


def dotted(n: int) -> str:
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def ranges_df(spark, bounds):
    rows = [
        (dotted(lo), dotted(hi), lo, hi, lo - lo % 65536, f"city_{i}", "r", "XX", tz)
        for i, (lo, hi, tz) in enumerate(bounds)
    ]
    return spark.createDataFrame(rows, LOC_SCHEMA)


def addresses_df(spark, addresses):
    return spark.createDataFrame([(a,) for a in addresses], "ip_address string")


def random_ranges(seed: int, count: int):
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        lo = rng.randrange(0, 2**32 - 2**21)
        width = rng.choice([1, 100, 4096, 65536, 200_000, 1_000_000])
        out.append((lo, lo + rng.randrange(0, width), rng.choice(["UTC", "Asia/Tokyo", None])))
    # a few ranges that touch the top of the address space and share bounds
    out += [(2**32 - 70_000, 2**32 - 1, "UTC"), (2**32 - 70_000, 2**32 - 1, "Europe/Paris"), (0, 0, "UTC")]
    return out


def test_bucketed_join_equals_bounds_test(spark):
    bounds = random_ranges(7, 300)
    rng = random.Random(11)
    addresses = []
    for lo, hi, _ in bounds[:150]:
        addresses += [dotted(x) for x in (lo - 1, lo, hi, hi + 1, (lo + hi) // 2) if 0 <= x < 2**32]
    addresses += [dotted(rng.randrange(0, 2**32)) for _ in range(500)]
    addresses += ["bad", None, "01.2.3.4", "255.255.255.255", "0.0.0.0"]
    rows = addresses_df(spark, addresses)
    locations = ranges_df(spark, bounds)
    bucketed = Counter(tuple(r) for r in geo.locate(rows, locations).drop("__ip_int").collect())
    direct = Counter(tuple(r) for r in geo.plain_range_join(rows, locations).collect())
    assert bucketed == direct
    assert sum(bucketed.values()) > 300


def test_inclusive_bounds_and_crossing_ranges(spark):
    lo, hi = 65536 * 5 - 10, 65536 * 7 + 3
    locations = ranges_df(spark, [(lo, hi, "UTC")])
    probes = {lo - 1: 0, lo: 1, lo + 20: 1, 65536 * 6 + 99: 1, hi: 1, hi + 1: 0}
    got = Counter(r.ip_address for r in geo.locate(addresses_df(spark, [dotted(p) for p in probes]), locations).collect())
    assert {p: got.get(dotted(p), 0) for p in probes} == probes


def test_overlap_gives_one_row_per_range(spark):
    locations = ranges_df(spark, [(1000, 2000, "UTC"), (1500, 2500, "Asia/Tokyo")])
    rows = geo.locate(addresses_df(spark, [dotted(1700), dotted(1700), dotted(1200)]), locations).collect()
    assert Counter(r.ip_address for r in rows) == {dotted(1700): 4, dotted(1200): 1}


def test_overlapping_ranges_matches_brute_force(spark):
    bounds = random_ranges(3, 400) + [(5000, 6000, "UTC"), (5000, 6000, "Asia/Tokyo"), (5500, 5500, None)]
    got = Counter(tuple(r) for r in geo.overlapping_ranges(ranges_df(spark, bounds)).collect())
    want = Counter()
    for i, (a_lo, a_hi, _) in enumerate(bounds):
        for b_lo, b_hi, _ in bounds[i + 1:]:
            if a_lo <= b_hi and b_lo <= a_hi:
                (s1, e1), (s2, e2) = sorted([(a_lo, a_hi), (b_lo, b_hi)])
                want[(s1, e1, s2, e2, min(e1, e2) - max(s1, s2) + 1)] += 1
    assert got == want


def test_one_wide_range_overlaps_every_range_inside_it_once(spark):
    inside = [(n * 64, n * 64 + 9, "UTC") for n in range(1, 3000)]
    pairs = geo.overlapping_ranges(ranges_df(spark, [(0, (1 << 32) - 1, "UTC"), *inside]))
    assert Counter(r.b_start_ip_int for r in pairs.where("a_start_ip_int = 0").collect()) == {lo: 1 for lo, _, _ in inside}
    assert pairs.count() == len(inside)


def test_ranges_crossing_buckets(spark):
    locations = ranges_df(spark, [(65536 - 1, 65536, "UTC"), (10, 20, "UTC"), (65536 * 3, 65536 * 6 - 1, "UTC")])
    locations = locations.withColumn("join_key", F.when(F.col("start_ip_int") == 10, F.lit(1)).otherwise(F.col("join_key")))
    got = sorted(tuple(r) for r in geo.ranges_crossing_buckets(locations).collect())
    assert got == [(65535, 65536, 0, 2, True), (65536 * 3, 65536 * 6 - 1, 65536 * 3, 3, True)]


def test_unlocated_reasons_partition_the_view(spark):
    locations = ranges_df(spark, [(1000, 2000, "UTC"), (3000, 4000, None), (3500, 3600, None)])
    view = spark.createDataFrame(
        [
            ("a", "e", "2025-01-01 10:00:00", dotted(1500)),
            ("b", "e", None, dotted(1500)),
            ("c", "e", "2025-01-01 10:00:00", None),
            ("d", "e", "2025-01-01 10:00:00", "1.2.3"),
            ("e", "e", "2025-01-01 10:00:00", dotted(2500)),
            ("f", "e", "2025-01-01 10:00:00", dotted(3550)),
            ("f", "e", "2025-01-01 10:00:00", dotted(3550)),
        ],
        "user_login string, user_event string, t string, ip_address string",
    ).select("user_login", "user_event", F.col("t").cast("timestamp_ntz").alias("datetime_iso8601"), "ip_address")
    reasons = Counter((r.user_login, r.reason) for r in unlocated_events(view, locations).collect())
    assert reasons == {("b", "no_time"): 1, ("c", "no_address"): 1, ("d", "bad_address"): 1, ("e", "no_range"): 1, ("f", "no_zone"): 2}
    assert enrich(view, locations).count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_is_hash_joins_without_python(spark, sf001):
    from embertrail.plans.locations import enrich_logs

    plan = _plan(enrich_logs(spark, sf001))
    assert "BroadcastHashJoin" in plan
    for forbidden in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan


def test_coverage_counts_match_direct_join(spark):
    bounds = random_ranges(5, 250) + [(70000, 80000, None), (75000, 76000, "UTC"), (75000, 76000, None)]
    locations = ranges_df(spark, bounds)
    rng = random.Random(2)
    addresses = [dotted(x) for lo, hi, _ in bounds for x in (lo, hi, hi + 1) if x < 2**32]
    addresses += [dotted(rng.randrange(0, 2**32)) for _ in range(300)] + ["bad", None]
    addresses = list(dict.fromkeys(addresses))
    rows = addresses_df(spark, addresses)
    covered = {(r.ip_address, r.ranges, r.zoned_ranges) for r in geo.with_coverage(rows, locations).collect()}
    pairs = geo.plain_range_join(rows, locations).collect()
    direct = Counter(r.ip_address for r in pairs)
    zoned = Counter(r.ip_address for r in pairs if r.timezone is not None)
    want = set()
    for a in addresses:
        valid = a is not None and a != "bad"
        want.add((a, direct[a] if valid else None, zoned[a] if valid else None))
    assert covered == want


def test_reconcile_counts_equal_running_the_layers(spark, sf001):
    from embertrail.plans.staged_files import layer_count_reconcile
    from embertrail.sources import staging

    got = layer_count_reconcile(spark, sf001).first()
    files = spark.read.parquet(f"{sf001}/log_files.parquet")
    records = staging.file_records(staging.parsed_files(files))
    raw = records.select(F.to_json("record").alias("raw_log"))
    from embertrail.operators.views import view_logs_current

    view = view_logs_current(raw)
    enriched = enrich(view, spark.read.parquet(f"{sf001}/ip_locations.parquet"))
    assert (got.file_count, got.raw_rows, got.view_rows, got.enriched_rows) == (
        files.count(), raw.count(), view.count(), enriched.count()
    )
    assert got.expected_rows == 10 * got.file_count
    assert got.raw_ok is (got.raw_rows == got.expected_rows)
