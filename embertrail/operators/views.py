"""Typed views over the raw log table.

The raw table holds one JSON record per row as text (``raw_log``).  Views
parse each record once, pick out its top-level keys as text and read the
event time.  The legacy feed carries an ``agent`` key; the current feed
drops it and adds ``ip_address``, so the current view keeps only records
whose ``agent`` is absent or JSON null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embertrail.functions.json_fields import (
    field_text,
    parse_event_time,
    record_variant,
    top_level_keys,
    wrap_parse,
    wrapped_is_valid,
)
from embertrail.operators.sizing import spread_input

CURRENT_VIEW_COLUMNS = ("user_event", "user_login", "datetime_iso8601", "ip_address", "raw_log")
LEGACY_VIEW_COLUMNS = ("agent", "user_event", "user_login", "datetime_iso8601", "raw_log")

_REC = "__record"


def with_record(raw: DataFrame, text_col: str = "raw_log") -> DataFrame:
    """Add the parsed record (VARIANT, NULL when the text is not valid JSON).

    The parse sits behind a one-element ``explode``, a plan boundary the
    optimizer does not inline through, so each text is parsed exactly once
    however many fields and filters read the record.
    """
    return spread_input(raw).select("*", F.explode(F.array(record_variant(F.col(text_col)))).alias(_REC))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` computed once per row, behind a one-element ``inline``."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def _field(key: str) -> Column:
    return field_text(F.col(_REC), key)


def variant_project(raw: DataFrame) -> DataFrame:
    """Every raw row with its known keys as typed columns beside the record."""
    return with_record(raw).select(
        _field("agent").alias("agent"),
        _field("ip_address").alias("ip_address"),
        _field("user_event").alias("user_event"),
        _field("user_login").alias("user_login"),
        parse_event_time(_field("datetime_iso8601")).alias("datetime_iso8601"),
        F.col("raw_log"),
    )


def variant_get_by_key(raw: DataFrame, key: str) -> DataFrame:
    """Every raw row with the text of one top-level field named literally by ``key``."""
    return with_record(raw).select(F.col("raw_log"), _field(key).alias("value"))


def filter_missing_key(raw: DataFrame, key: str = "agent") -> DataFrame:
    """Raw rows whose ``key`` is absent or JSON null, with their ip_address field."""
    return (
        with_record(raw)
        .where(_field(key).isNull())
        .select(F.col("raw_log"), _field("ip_address").alias("ip_address"))
    )


def view_logs_legacy(raw: DataFrame) -> DataFrame:
    """First log view: agent, event, login and time of every raw record, unfiltered."""
    return with_record(raw).select(
        _field("agent").alias("agent"),
        _field("user_event").alias("user_event"),
        _field("user_login").alias("user_login"),
        parse_event_time(_field("datetime_iso8601")).alias("datetime_iso8601"),
        F.col("raw_log"),
    )


def view_logs_current(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current-feed records (agent absent or JSON null) as typed columns.

    ``columns`` optionally renames the five output columns, in order.
    """
    fields = computed_once(
        with_record(raw),
        __agent=_field("agent"),
        user_event=_field("user_event"),
        user_login=_field("user_login"),
        __time_text=_field("datetime_iso8601"),
        ip_address=_field("ip_address"),
    )
    current = fields.where(F.col("__agent").isNull())
    view = computed_once(current, datetime_iso8601=parse_event_time(F.col("__time_text"))).select(
        "user_event", "user_login", "datetime_iso8601", "ip_address", "raw_log"
    )
    if columns is not None:
        view = view.toDF(*columns)
    return view


def filter_like_login(view: DataFrame, text: str) -> DataFrame:
    """View rows whose user_login contains ``text`` literally (case-sensitive)."""
    return view.where(F.col("user_login").contains(F.lit(text)))


def order_by_login(view: DataFrame) -> DataFrame:
    """View rows in ascending code-point order of user_login, NULL logins last.

    The other columns break ties, so a login with very many rows can be
    sorted by several tasks.
    """
    others = [c for c in view.columns if c != "user_login"]
    return view.orderBy(F.col("user_login").asc_nulls_last(), *others)


def cast_variant_fields(raw: DataFrame) -> DataFrame:
    """The event-time field of every record as text and as timestamp_ntz."""
    text = _field("datetime_iso8601")
    return with_record(raw).select(text.alias("time_text"), parse_event_time(text).alias("event_time"))


def parse_json_column(raw: DataFrame, text_col: str = "raw_log") -> DataFrame:
    """Each text with a strict validity flag and its sorted top-level keys (one parse per text)."""
    wrapped = computed_once(spread_input(raw), __wrapped=wrap_parse(F.col(text_col)))
    valid = wrapped_is_valid(F.col("__wrapped"), F.col(text_col))
    record = F.when(valid, F.try_variant_get(F.col("__wrapped"), "$[0]", "variant"))
    return wrapped.select(F.col(text_col), valid.alias("is_valid"), top_level_keys(record).alias("top_keys"))
