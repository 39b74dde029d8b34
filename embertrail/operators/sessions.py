"""Play sessions: a gamer's events without a long pause between them.

A gamer's time is cut into hours.  Sessions are found within each hour, and
one row per gamer and hour tells which of them go on from the hour before.  A
gamer with very many events is thus spread over as many tasks as hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embertrail.functions.localtime import start_of_hour

DEFAULT_GAP = dt.timedelta(minutes=30)


def play_sessions(events: DataFrame, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """One row per gamer and session: start_utc, end_utc, events and start_tod.

    An event at most ``gap`` after the one before belongs to its session.
    Events alike in time and name count once; rows without a gamer are left out.
    """
    pause = F.lit(gap)
    named = events.where("gamer_name IS NOT NULL AND game_event_utc IS NOT NULL")
    single = named.groupBy("gamer_name", "game_event_utc", "game_event_name").agg(F.min("tod_name").alias("tod"))
    timed = single.withColumn("hour", start_of_hour(F.col("game_event_utc")))
    within = Window.partitionBy("gamer_name", "hour").orderBy("game_event_utc")
    last = F.lag("game_event_utc").over(within)
    begins = timed.withColumn("begin", F.when(last.isNull() | (F.col("game_event_utc") > last + pause), F.col("game_event_utc")))
    placed = begins.withColumn("begin", F.max("begin").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = placed.groupBy("gamer_name", "hour", "begin").agg(
        F.max("game_event_utc").alias("end"),
        F.count("*").alias("events"),
        F.min(F.when(F.col("game_event_utc") == F.col("begin"), F.col("tod"))).alias("tod"),
    )
    hours = pieces.groupBy("gamer_name", "hour").agg(
        F.min("begin").alias("first_begin"), F.max("begin").alias("last_begin"), F.max("end").alias("last_end")
    )
    by_hour = Window.partitionBy("gamer_name").orderBy("hour")
    goes_on = F.coalesce(F.col("first_begin") <= F.lag("last_end").over(by_hour) + pause, F.lit(False))
    # The session open at the end of an hour began in it, unless all of the hour goes on from before.
    began_here = F.when(~F.col("goes_on") | (F.col("last_begin") > F.col("first_begin")), F.col("last_begin"))
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hours.withColumn("goes_on", goes_on)
        .withColumn("began_here", began_here)
        .withColumn("open_begin", F.last("began_here", ignorenulls=True).over(earlier))
        .where("goes_on")
        .select("gamer_name", "hour", F.col("first_begin").alias("begin"), "open_begin")
    )
    joined = pieces.join(carried, ["gamer_name", "hour", "begin"], "left")
    start = F.coalesce("open_begin", "begin")
    return (
        joined.groupBy("gamer_name", start.alias("start_utc"))
        .agg(
            F.max("end").alias("end_utc"),
            F.sum("events").cast("bigint").alias("events"),
            F.min(F.when(F.col("open_begin").isNull(), F.col("tod"))).alias("start_tod"),
        )
        .select("gamer_name", "start_utc", "end_utc", "events", "start_tod")
    )


def concurrent_players(sessions: DataFrame) -> DataFrame:
    """For each hour with anybody online: the most gamers online at once, when first, and how many in all.

    ``sessions`` are those of :func:`play_sessions`; both ends count.  Within
    an hour, the number online changes only where a session begins or ends.
    """
    hour = dt.timedelta(hours=1)
    span = F.sequence(start_of_hour(F.col("start_utc")), start_of_hour(F.col("end_utc")), F.lit(hour))
    reached = sessions.select("gamer_name", "start_utc", "end_utc", F.explode(span).alias("hour_utc"))
    begin = F.greatest("start_utc", "hour_utc")
    ends_here = F.col("end_utc") < F.col("hour_utc") + F.lit(hour)
    # At one instant, arrivals count before departures, since both ends belong to a session.
    arrival = F.struct(begin.alias("at"), F.lit(0).alias("leaves"), F.lit(1).alias("change"))
    departure = F.when(ends_here, F.struct(F.col("end_utc").alias("at"), F.lit(1).alias("leaves"), F.lit(-1).alias("change")))
    changes = reached.select("hour_utc", F.explode(F.array_compact(F.array(arrival, departure))).alias("c")).select("hour_utc", "c.*")
    summed = changes.groupBy("hour_utc", "at", "leaves").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("hour_utc").orderBy("at", "leaves").rowsBetween(Window.unboundedPreceding, 0)
    online = summed.withColumn("online", F.sum("change").over(order))
    peaks = online.groupBy("hour_utc").agg(F.min(F.struct((-F.col("online")).alias("less"), "at")).alias("peak"))
    gamers = reached.groupBy("hour_utc").agg(F.countDistinct("gamer_name").alias("gamers"))
    return peaks.join(gamers, "hour_utc").select(
        "hour_utc", (-F.col("peak.less")).cast("bigint").alias("peak"), F.col("peak.at").alias("peak_utc"), "gamers"
    )
