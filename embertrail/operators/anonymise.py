"""A copy of the enriched table for outsiders, in which nobody can be found by name or place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embertrail.operators.sizing import broadcast_if_small

PLACE = ("country", "region", "city")


def keyed_id(name: Column, secret: str) -> Column:
    """An id for each name that cannot be computed from the name without ``secret``; null for null."""
    # Hashed twice, so that no longer name's id can be derived from a known one.
    inner = F.sha2(F.concat(F.lit(f"{secret}\0"), name), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\0"), inner), 256)


def _same_place(left: str, right: str) -> Column:
    country, region, city = (F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in PLACE)
    return country & region & city


def coarser_places(rows: DataFrame, k: int, work_dir: str) -> DataFrame:
    """For each place of ``rows`` the one to show instead, so that every place shown has at least ``k`` gamers.

    Places with fewer gamers lose their city; of those left without one, the
    small ones lose their region, and then their country.  Small groups
    without any place have no row here.  ``old_`` columns hold the place in
    ``rows``.  Only distinct pairs of place and gamer are counted.
    """
    spark = rows.sparkSession
    pairs = rows.select("gamer_name", *(F.col(c).alias(f"old_{c}") for c in PLACE), *PLACE).distinct()
    for step, lost in enumerate(("city", "region", "country", None)):
        path = f"{work_dir}/places_{step}"
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        finer = PLACE[PLACE.index(lost) + 1 :] if lost else PLACE
        small = pairs.groupBy(*PLACE).agg(F.countDistinct("gamer_name").alias("n")).where(F.col("n") < k)
        for column in finer:
            small = small.where(F.col(column).isNull())
        small = broadcast_if_small(small.select(*(F.col(c).alias(f"small_{c}") for c in PLACE), F.lit(True).alias("small")))
        if lost is None:
            return pairs.join(small, _same_place("", "small_"), "left_anti").drop("gamer_name").distinct()
        marked = pairs.join(small, _same_place("", "small_"), "left")
        shown = {lost: F.when(F.col("small").isNull(), F.col(lost))}
        pairs = marked.select(*(shown.get(c, F.col(c)).alias(c) for c in pairs.columns))


def anonymised(rows: DataFrame, k: int, secret: str, work_dir: str) -> DataFrame:
    """Enriched rows without names, addresses and exact times, at places that at least ``k`` gamers share."""
    places = broadcast_if_small(coarser_places(rows, k, work_dir).toDF(*(f"old_{c}" for c in PLACE), *(f"new_{c}" for c in PLACE)))
    return rows.join(places, _same_place("", "old_")).select(
        keyed_id(F.col("gamer_name"), secret).alias("gamer_id"),
        "game_event_name",
        F.trunc(F.to_date("game_event_utc"), "week").alias("week"),
        *(F.col(f"new_{c}").alias(c) for c in reversed(PLACE)),
        "dow_name",
        "tod_name",
    )
