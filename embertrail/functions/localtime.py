"""Local wall-clock time, weekday and time-of-day label of UTC event times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Time-of-day label of each local hour, 0 to 23.
TIME_OF_DAY_LABELS = [
    (0, "Late at night"),
    (1, "Late at night"),
    (2, "Late at night"),
    (3, "Toward morning"),
    (4, "Toward morning"),
    (5, "Toward morning"),
    (6, "Early morning"),
    (7, "Early morning"),
    (8, "Early morning"),
    (9, "Mid-morning"),
    (10, "Mid-morning"),
    (11, "Late morning"),
    (12, "Late morning"),
    (13, "Early afternoon"),
    (14, "Early afternoon"),
    (15, "Mid-afternoon"),
    (16, "Mid-afternoon"),
    (17, "Late afternoon"),
    (18, "Late afternoon"),
    (19, "Early evening"),
    (20, "Early evening"),
    (21, "Late evening"),
    (22, "Late evening"),
    (23, "Late evening"),
]

# Zones the session-zone demonstration switches between.
DEMO_ZONES = ["UTC", "Africa/Nairobi", "Pacific/Funafuti", "Asia/Shanghai"]


def time_of_day_lookup(spark: SparkSession) -> DataFrame:
    """The 24-row hour-to-label table (hour int, tod_name string)."""
    values = ", ".join(f"({h}, '{name}')" for h, name in TIME_OF_DAY_LABELS)
    return spark.sql(
        f"SELECT CAST(hour AS INT) AS hour, CAST(tod_name AS STRING) AS tod_name "
        f"FROM VALUES {values} AS lookup(hour, tod_name)"
    )


def to_local_time(utc_wall_clock: Column, zone: Column) -> Column:
    """UTC wall clock (timestamp_ntz) to the wall clock of ``zone``, by tz rules.

    NULL time or zone gives NULL; an unknown zone name fails the query.
    """
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock)


def day_name(local_time: Column) -> Column:
    """Three-letter English weekday, Mon..Sun."""
    return F.dayname(local_time)


def hour_of_day(local_time: Column) -> Column:
    """Hour field 0-23 of a wall-clock time, with no zone conversion."""
    return F.hour(local_time).cast("int")


def time_of_day(local_time: Column) -> Column:
    """Time-of-day label of a wall-clock time."""
    return F.get(F.array(*(F.lit(label) for _, label in TIME_OF_DAY_LABELS)), hour_of_day(local_time))


def start_of_hour(wall_clock: Column) -> Column:
    """The full hour of a zoneless time, whatever the session's zone."""
    into = F.make_dt_interval(mins=F.minute(wall_clock), secs=F.date_part(F.lit("SECOND"), wall_clock))
    return wall_clock - into


def instant_in_zone(instant: Column, zone: Column) -> Column:
    """Wall clock in ``zone`` at a zoned instant (timestamp), independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(instant))


def utc_wall_clock(instant: Column) -> Column:
    """UTC wall clock (timestamp_ntz) of a zoned instant, exact and session-independent."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def truncate_to_second(instant: Column) -> Column:
    """A load time stamped in whole seconds (``current_timestamp(0)``)."""
    return F.date_trunc("second", instant)
