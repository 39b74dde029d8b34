"""Address ranges without overlaps, so that every address has one place.

Where ranges overlap, the narrowest one holds.  Ranges are cut at /16 blocks;
within a block they are laid over its addresses, widest first, and what is
seen from above are the new ranges.  A block has 65,536 addresses however many
ranges touch it, and ranges that lie alike in it count once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embertrail.functions.ip import BUCKET_BITS, bucket_index, int_to_ip, ip_to_join_key
from embertrail.functions.localtime import day_name, time_of_day, to_local_time
from embertrail.operators.geo import ranges_by_bucket, with_ip_int
from embertrail.operators.sizing import broadcast_if_small

# Of equally narrow ranges the first in this order holds.
TIE_ORDER = ("start_ip_int", "timezone", "country", "region", "city")

PLACE_COLUMNS = ("city", "region", "country", "timezone")

_BLOCK = 1 << BUCKET_BITS


def rank_of(columns: tuple[str, ...] | list[str]) -> Column:
    """A value to sort by: the columns ascending, texts by code point, nulls last."""
    return F.struct(*(part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def _seen_from_above(ranges: pd.DataFrame) -> pd.DataFrame:
    """Runs of addresses of one block with the same winner; ``ranges`` are all that touch the block."""
    order = np.argsort(ranges["place_in_block"].to_numpy())[::-1]
    top = np.full(_BLOCK, -1, np.int64)
    first, last = ranges["first"].to_numpy(), ranges["last"].to_numpy()
    for i in order.tolist():
        top[first[i] : last[i] + 1] = i
    starts = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
    ends = np.append(starts[1:], _BLOCK) - 1
    covered = top[starts] >= 0
    runs = ranges.iloc[top[starts[covered]]].drop(columns=["first", "last", "place_in_block"])
    return runs.assign(first=starts[covered], last=ends[covered])


def flatten_ranges(locations: DataFrame) -> DataFrame:
    """The range table rebuilt so that no two ranges overlap and none crosses a /16 block.

    An address belongs to the narrowest range that contains it, then to the
    first in ``TIE_ORDER``.  One row per longest run of addresses of a block
    with the same winner; neighbours of equal place stay apart.  Ranges with a
    null bound, or that end before they start, contain nothing.
    """
    columns = ("start_ip_int", "end_ip_int", *PLACE_COLUMNS)
    parts = ranges_by_bucket(locations.select(*columns), columns).withColumnRenamed("__range_bucket", "block")
    base = F.col("block") * _BLOCK
    cut = parts.withColumns(
        {
            "first": F.greatest("start_ip_int", base) - base,
            "last": F.least("end_ip_int", base + (_BLOCK - 1)) - base,
            "width": F.col("end_ip_int") - F.col("start_ip_int"),
        }
    )
    best = F.min(F.struct("width", rank_of(TIE_ORDER).alias("rank"))).alias("best")
    alike = cut.groupBy("block", "first", "last").agg(best)
    best_first = F.row_number().over(Window.partitionBy("block").orderBy("best")).alias("place_in_block")
    laid = alike.select("block", best_first, "first", "last", *(F.col(f"best.rank.{c}").alias(c) for c in PLACE_COLUMNS))
    schema = "block bigint, city string, region string, country string, timezone string, first bigint, last bigint"
    runs = laid.groupBy("block").applyInPandas(
        lambda ranges: _seen_from_above(ranges)[["block", *PLACE_COLUMNS, "first", "last"]], schema
    )
    start, end = base + F.col("first"), base + F.col("last")
    return runs.select(
        int_to_ip(start).alias("start_ip"),
        int_to_ip(end).alias("end_ip"),
        start.alias("start_ip_int"),
        end.alias("end_ip_int"),
        ip_to_join_key(start).alias("join_key"),
        "city",
        "region",
        "country",
        "timezone",
    )


def relocate(enhanced: DataFrame, flat: DataFrame) -> DataFrame:
    """Give every enriched row the place, zone and local time that ``flat`` has for its address.

    ``flat`` has no overlaps, so no row is multiplied.  Rows in no range stay
    as they are, but for a missing local time, which follows from their zone.
    """
    names = {"city": "city", "region": "region", "country": "country", "gamer_ltz_name": "timezone"}
    ranges = broadcast_if_small(
        flat.select(
            bucket_index(F.col("start_ip_int")).alias("__block"),
            F.col("start_ip_int").alias("__first"),
            F.col("end_ip_int").alias("__last"),
            *(F.col(c).alias(f"__{c}") for c in PLACE_COLUMNS),
        )
    )
    rows = with_ip_int(enhanced, keep_invalid=True)
    inside = (F.col("__bucket") == F.col("__block")) & F.col("__ip_int").between(F.col("__first"), F.col("__last"))
    met = rows.join(ranges, inside, "left")
    found = F.col("__first").isNotNull()
    zone = F.when(found, F.col("__timezone")).otherwise(F.col("gamer_ltz_name"))
    timed = met.withColumn("__local", to_local_time(F.col("game_event_utc"), zone))
    changed = {old: F.when(found, F.col(f"__{new}")).otherwise(F.col(old)) for old, new in names.items()} | {
        "game_event_ltz": F.when(found, F.col("__local")).otherwise(F.coalesce("game_event_ltz", "__local")),
        "dow_name": F.when(found, day_name(F.col("__local"))).otherwise(F.col("dow_name")),
        "tod_name": F.when(found, time_of_day(F.col("__local"))).otherwise(F.col("tod_name")),
    }
    return timed.select(*(changed.get(c, F.col(c)).alias(c) for c in enhanced.columns))
