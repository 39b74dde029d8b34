"""Find for each event the row nearest to it in time within a group, such as a gamer.

A group's time is cut into hours.  The nearest rows are found within each
hour, and one row per group and hour tells of the last row before it and the
first after it.  A group with very many rows is thus spread over as many tasks
as hours, and no two of its rows are paired up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from embertrail.functions.localtime import start_of_hour


def _latest_before(values: Column, order: WindowSpec, including_row: bool) -> Column:
    return F.last(values, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0 if including_row else -1))


def nearest_in_time(asked: DataFrame, known: DataFrame, group: str, time: str, instants_path: str) -> DataFrame:
    """For each distinct ``group`` and ``time`` of ``asked``: the nearest row of ``known``, at any distance.

    ``known`` has the two columns and a struct ``value``.  Of values at one
    instant the smallest counts, of two equally near instants the earlier.
    Gives ``group``, ``time`` and ``nearest``, a struct of the instant ``at``
    and the ``value``.  Groups without known rows and rows without group or
    time are left out.  The instants of both inputs are written to
    ``instants_path`` first, so neither input is computed twice.
    """
    nothing = F.lit(None).cast(known.schema["value"].dataType)
    questions = asked.select(group, time, nothing.alias("value"), F.lit(True).alias("asked"))
    merged = (
        known.select(group, time, "value", F.lit(False).alias("asked"))
        .unionByName(questions)
        .where(F.col(group).isNotNull() & F.col(time).isNotNull())
        .groupBy(group, time)
        .agg(F.min("value").alias("value"), F.max("asked").alias("asked"))
    )
    merged.write.parquet(instants_path)
    instants = (
        asked.sparkSession.read.parquet(instants_path)
        .withColumn("hour", start_of_hour(F.col(time)))
        .withColumn("seen", F.when(F.col("value").isNotNull(), F.struct(F.col(time).alias("at"), "value")))
    )
    hours = instants.groupBy(group, "hour").agg(
        F.min("seen").alias("first"), F.max("seen").alias("last"), F.max("asked").alias("asked")
    )
    by_hour = Window.partitionBy(group)
    around = hours.select(
        group,
        "hour",
        _latest_before(F.col("last"), by_hour.orderBy("hour"), False).alias("earlier"),
        _latest_before(F.col("first"), by_hour.orderBy(F.desc("hour")), False).alias("later"),
        F.col("asked").alias("hour_asked"),
    ).where("hour_asked")
    within = Window.partitionBy(group, "hour")
    placed = instants.select(
        group,
        time,
        "hour",
        "asked",
        _latest_before(F.col("seen"), within.orderBy(time), True).alias("before"),
        _latest_before(F.col("seen"), within.orderBy(F.desc(time)), False).alias("after"),
    ).where("asked")
    before, after = F.coalesce("before", "earlier"), F.coalesce("after", "later")
    earlier_wins = after.isNull() | (F.col(time) - before["at"] <= after["at"] - F.col(time))
    nearest = F.when(earlier_wins, before).otherwise(after)
    return placed.join(around, [group, "hour"]).select(group, time, nearest.alias("nearest")).where("nearest IS NOT NULL")
