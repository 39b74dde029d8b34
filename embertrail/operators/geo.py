"""Locate IPv4 addresses in a table of inclusive address ranges.

A point-in-interval join has no equality to hash on.  Every range is
therefore listed once per /16 bucket it touches (``sequence`` of bucket
indexes, exploded), and an address probes only its own bucket with the
bounds as a residual test.  This matches the plain range join exactly - also
for ranges that cross bucket boundaries, which the stored ``join_key``
(naming only the start's bucket) would miss - while running as a hash join.

The range table is a dimension whose size does not grow with the event
volume; it is broadcast after a row-count check, so the large event side is
never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embertrail.functions.ip import BUCKET_BITS, bucket_index, ip_to_int
from embertrail.operators.sizing import DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_small

RANGE_COLUMNS = ("start_ip_int", "end_ip_int", "city", "region", "country", "timezone")

_IP = "__ip_int"
_BUCKET = "__bucket"
_RANGE_BUCKET = "__range_bucket"


def ranges_by_bucket(
    locations: DataFrame,
    columns: tuple[str, ...] = RANGE_COLUMNS,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """One row per (range, bucket the range touches), with ``__range_bucket``."""
    return locations.where(
        F.col("start_ip_int").isNotNull()
        & F.col("end_ip_int").isNotNull()
        & (F.col("start_ip_int") <= F.col("end_ip_int"))
    ).select(
        *[F.col(c) for c in columns],
        F.explode(
            F.sequence(bucket_index(F.col("start_ip_int"), bucket_bits), bucket_index(F.col("end_ip_int"), bucket_bits))
        ).alias(_RANGE_BUCKET),
    )


def with_ip_int(
    rows: DataFrame, ip_col: str = "ip_address", bucket_bits: int = BUCKET_BITS, keep_invalid: bool = False
) -> DataFrame:
    """Rows with a valid address (or, with ``keep_invalid``, all rows), with its integer and bucket index added."""
    with_int = rows.select("*", F.explode(F.array(ip_to_int(F.col(ip_col)))).alias(_IP))
    valid = with_int if keep_invalid else with_int.where(F.col(_IP).isNotNull())
    return valid.withColumn(_BUCKET, bucket_index(F.col(_IP), bucket_bits))


def _range_condition(left: DataFrame, right: DataFrame) -> Column:
    return (left[_BUCKET] == right[_RANGE_BUCKET]) & left[_IP].between(right["start_ip_int"], right["end_ip_int"])


def locate(
    rows: DataFrame,
    locations: DataFrame,
    ip_col: str = "ip_address",
    range_columns: tuple[str, ...] = ("city", "region", "country", "timezone"),
    how: str = "inner",
    bucket_bits: int = BUCKET_BITS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Pair each row whose address is valid with every range containing it.

    ``how`` is ``inner`` (pairs, with the range columns added), ``left_semi``
    (rows with at least one range) or ``left_anti`` (rows with none).  Rows
    with an invalid or NULL address never pair; overlapping ranges give one
    pair each; repeated rows stay repeated.
    """
    keep = tuple(dict.fromkeys(("start_ip_int", "end_ip_int", *range_columns)))
    left = with_ip_int(rows, ip_col, bucket_bits)
    right = broadcast_if_small(ranges_by_bucket(locations, keep, bucket_bits), broadcast_max_rows)
    joined = left.join(right, _range_condition(left, right), how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(_IP, _BUCKET)
    extra = [c for c in range_columns if c not in rows.columns]
    return joined.select(*[left[c] for c in rows.columns], *[right[c] for c in extra], left[_IP])


def plain_range_join(rows: DataFrame, locations: DataFrame, ip_col: str = "ip_address") -> DataFrame:
    """The same pairs as :func:`locate` by a direct bounds test (a nested-loop join).

    Only for small inputs, such as checking :func:`locate` against it.
    """
    left = rows.withColumn(_IP, ip_to_int(F.col(ip_col))).where(F.col(_IP).isNotNull())
    cond = left[_IP].between(locations["start_ip_int"], locations["end_ip_int"])
    joined = left.join(locations, cond, "inner")
    return joined.select(*[left[c] for c in rows.columns], *[locations[c] for c in ("city", "region", "country", "timezone")])


def point_lookup(locations: DataFrame, address: str) -> DataFrame:
    """Ranges containing one dotted IPv4 address; none when it is not valid.

    The bounds test on a literal reaches the Parquet scan as pushed filters,
    so row groups of a start-sorted range table are skipped.
    """
    columns = ("start_ip", "end_ip", "start_ip_int", "end_ip_int", "city", "region", "country", "timezone")
    n = locations.sparkSession.range(1).select(ip_to_int(F.lit(address)).alias("n")).first()["n"]
    if n is None:
        return locations.select(*columns).where(F.lit(False))
    return locations.where((F.col("start_ip_int") <= F.lit(n)) & (F.col("end_ip_int") >= F.lit(n))).select(*columns)


def ranges_crossing_buckets(locations: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Ranges spanning more than one bucket, with bucket count and a stored-key check."""
    width = 1 << bucket_bits
    start_bucket = bucket_index(F.col("start_ip_int"), bucket_bits)
    end_bucket = bucket_index(F.col("end_ip_int"), bucket_bits)
    expected_key = F.col("start_ip_int") - F.pmod(F.col("start_ip_int"), F.lit(width))
    return locations.where(start_bucket != end_bucket).select(
        "start_ip_int",
        "end_ip_int",
        "join_key",
        (end_bucket - start_bucket + 1).cast("bigint").alias("buckets"),
        (F.col("join_key") == expected_key).alias("key_ok"),
    )


def overlapping_ranges(locations: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Unordered pairs of distinct ranges whose inclusive intervals share an address.

    Ranges are ordered by (start, end, row hash).  A range ``b`` overlaps an
    earlier range ``a`` exactly when ``a`` holds ``b``'s start.  A running
    maximum of end bounds within each bucket finds the ranges with an earlier
    partner.  Those look for their partners among ranges of one length class
    at a time, in buckets as wide as the class, so a very wide range meets
    every range inside it without making these meet each other.
    """
    ordered = locations.select(
        "start_ip_int",
        "end_ip_int",
        # Hashed as JSON, so that a null and the column it stands in count too.
        F.xxhash64(F.to_json(F.struct(*locations.columns), {"ignoreNullFields": "false"})).alias("__row_hash"),
    )
    spread = ranges_by_bucket(ordered, ("start_ip_int", "end_ip_int", "__row_hash"), bucket_bits)
    order = F.struct("start_ip_int", "end_ip_int", "__row_hash")
    before = (
        Window.partitionBy(_RANGE_BUCKET)
        .orderBy("start_ip_int", "end_ip_int", "__row_hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    home = spread.withColumn("__max_end_before", F.max("end_ip_int").over(before)).where(
        (F.col(_RANGE_BUCKET) == bucket_index(F.col("start_ip_int"), bucket_bits))
        & (F.col("__max_end_before") >= F.col("start_ip_int"))
    )
    # A range of class n is at most 2^n addresses long, so it touches at most two buckets of that width.
    b = home.select(
        F.col("start_ip_int").alias("b_start_ip_int"),
        F.col("end_ip_int").alias("b_end_ip_int"),
        order.alias("b_order"),
        F.explode(F.sequence(F.lit(1), F.lit(32))).alias("b_class"),
    ).withColumn("b_bucket", F.expr("shiftright(b_start_ip_int, b_class)"))
    a = (
        ordered.where("start_ip_int <= end_ip_int")
        .withColumn("a_class", F.length(F.bin(F.col("end_ip_int") - F.col("start_ip_int"))))
        .select(
            F.col("start_ip_int").alias("a_start_ip_int"),
            F.col("end_ip_int").alias("a_end_ip_int"),
            order.alias("a_order"),
            "a_class",
            F.explode(
                F.expr("array_distinct(array(shiftright(start_ip_int, a_class), shiftright(end_ip_int, a_class)))")
            ).alias("a_bucket"),
        )
    )
    pairs = broadcast_if_small(a).join(
        b,
        (F.col("a_class") == F.col("b_class"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_end_ip_int") >= F.col("b_start_ip_int"))
        & (F.col("a_order") < F.col("b_order")),
    )
    return pairs.select(
        "a_start_ip_int",
        "a_end_ip_int",
        "b_start_ip_int",
        "b_end_ip_int",
        (
            F.least("a_end_ip_int", "b_end_ip_int") - F.greatest("a_start_ip_int", "b_start_ip_int") + 1
        ).alias("overlap_size"),
    )


def range_coverage(locations: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Disjoint address segments with how many ranges, and zoned ranges, cover each.

    Within each bucket, every range contributes +1 at its (clipped) start
    and -1 after its (clipped) end; a running sum over the sorted breakpoints
    gives the coverage of the segment starting at each breakpoint.  Each
    address then lies in at most one segment, so one equi-join on the bucket
    answers "is it in any range, in a zoned range, in how many" without
    multiplying rows.  Work per bucket is bounded by the ranges touching it.
    """
    width = 1 << bucket_bits
    spread = ranges_by_bucket(locations, ("start_ip_int", "end_ip_int", "timezone"), bucket_bits)
    lo = F.greatest(F.col("start_ip_int"), F.col(_RANGE_BUCKET) * F.lit(width))
    hi_next = F.least(F.col("end_ip_int"), (F.col(_RANGE_BUCKET) + 1) * F.lit(width) - 1) + 1
    zoned = F.when(F.col("timezone").isNotNull(), 1).otherwise(0)
    events = spread.select(
        F.col(_RANGE_BUCKET),
        F.explode(
            F.array(
                F.struct(lo.alias("at"), F.lit(1).alias("d_all"), zoned.alias("d_zoned")),
                F.struct(hi_next.alias("at"), F.lit(-1).alias("d_all"), (-zoned).alias("d_zoned")),
            )
        ).alias("e"),
    ).select(_RANGE_BUCKET, "e.*")
    points = events.groupBy(_RANGE_BUCKET, "at").agg(F.sum("d_all").alias("d_all"), F.sum("d_zoned").alias("d_zoned"))
    ordered = Window.partitionBy(_RANGE_BUCKET).orderBy("at")
    running = Window.partitionBy(_RANGE_BUCKET).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    segments = points.select(
        _RANGE_BUCKET,
        F.col("at").alias("seg_start"),
        (F.lead("at").over(ordered) - 1).alias("seg_end"),
        F.sum("d_all").over(running).cast("bigint").alias("ranges"),
        F.sum("d_zoned").over(running).cast("bigint").alias("zoned_ranges"),
    )
    return segments.where(F.col("ranges") > 0)


def with_coverage(
    rows: DataFrame,
    locations: DataFrame,
    ip_col: str = "ip_address",
    bucket_bits: int = BUCKET_BITS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Every row with ``ranges`` and ``zoned_ranges`` covering its address.

    Rows with an invalid or NULL address get NULL counts; every row is kept
    exactly once.
    """
    left = rows.select("*", F.explode(F.array(ip_to_int(F.col(ip_col)))).alias(_IP)).withColumn(
        _BUCKET, bucket_index(F.col(_IP), bucket_bits)
    )
    right = broadcast_if_small(range_coverage(locations, bucket_bits), broadcast_max_rows)
    cond = (left[_BUCKET] == right[_RANGE_BUCKET]) & left[_IP].between(right["seg_start"], right["seg_end"])
    joined = left.join(right, cond, "left_outer")
    valid = left[_IP].isNotNull()
    return joined.select(
        *[left[c] for c in rows.columns],
        left[_IP],
        F.when(valid, F.coalesce(right["ranges"], F.lit(0))).alias("ranges"),
        F.when(valid, F.coalesce(right["zoned_ranges"], F.lit(0))).alias("zoned_ranges"),
    )


def rows_unlike_ranges(
    rows: DataFrame,
    locations: DataFrame,
    pairs: dict[str, str],
    ip_col: str = "ip_address",
    bucket_bits: int = BUCKET_BITS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Rows whose address lies in some range, but in none whose values equal the row's.

    ``pairs`` maps a row column to the range column it should equal (NULLs
    equal NULLs).  Two broadcast joins - an anti join on address plus
    values, then a semi join on address - keep repeated rows repeated.
    """
    range_cols = tuple(dict.fromkeys(pairs.values()))
    spread = ranges_by_bucket(locations, ("start_ip_int", "end_ip_int", *range_cols), bucket_bits)
    right = broadcast_if_small(
        spread.select(
            F.col(_RANGE_BUCKET), F.col("start_ip_int").alias("__lo"), F.col("end_ip_int").alias("__hi"),
            *[F.col(c).alias(f"__r_{c}") for c in range_cols],
        ),
        broadcast_max_rows,
    )
    left = with_ip_int(rows, ip_col, bucket_bits)
    inside = (left[_BUCKET] == right[_RANGE_BUCKET]) & left[_IP].between(right["__lo"], right["__hi"])
    same = inside
    for row_col, range_col in pairs.items():
        same = same & left[row_col].eqNullSafe(right[f"__r_{range_col}"])
    differing = left.join(right, same, "left_anti")
    return differing.join(right, (differing[_BUCKET] == right[_RANGE_BUCKET]) & differing[_IP].between(right["__lo"], right["__hi"]), "left_semi").select(*rows.columns)
