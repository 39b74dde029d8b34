"""Strict JSON parsing of record text and extraction of top-level fields.

A record text is valid when it is exactly one JSON value, surrounded by
white space at most, with no duplicate key in any object and no number with
a leading zero.  ``try_parse_json`` already rejects duplicate keys and
leading zeros, but it stops after the first value and ignores whatever
follows.  Parsing ``[<text>,"<marker>"]`` instead closes that gap: trailing
content either breaks the parse or must itself end in ``,"<marker>"]``.
The marker is the SHA-256 of the text, which no text can contain, so one
native parse both validates the text exactly and yields its value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, ' ' or 'T' in between, an optional fraction of up to
# nine digits (the first six are kept), then an optional 'Z' or +HH:MM/-HH:MM
# that is dropped without shifting the clock.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:(\.[0-9]{1,6})[0-9]{0,3})?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def end_marker(text: Column) -> Column:
    """The marker closing the wrapped text: its SHA-256, which the text cannot contain."""
    return F.sha2(text, 256)


def wrap_parse(text: Column) -> Column:
    """Parse ``[<text>,"<marker>"]`` as VARIANT; NULL when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end_marker(text), F.lit('"]')))


def wrapped_is_valid(wrapped: Column, text: Column) -> Column:
    """True when the wrapped parse of ``text`` holds exactly its value and the marker."""
    return F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == end_marker(text))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )


def record_variant(text: Column) -> Column:
    """The text's single JSON value as VARIANT, or NULL when the text is not valid."""
    wrapped = wrap_parse(text)
    return F.when(wrapped_is_valid(wrapped, text), F.try_variant_get(wrapped, "$[0]", "variant"))


def is_valid_json(text: Column) -> Column:
    """True when the text is exactly one strict JSON value; never NULL."""
    return wrapped_is_valid(wrap_parse(text), text)


def key_path(key: str) -> str:
    """A variant path naming one top-level key literally (dots and spaces included)."""
    if '"' not in key:
        return f'$["{key}"]'
    if "'" not in key:
        return f"$['{key}']"
    raise ValueError(f"key holds both quote characters: {key!r}")


def field_text(record: Column, key: str) -> Column:
    """Text of a top-level field of a VARIANT record.

    A JSON string gives its text, a number or boolean its JSON text, an object
    or array its compact JSON text; an absent key, JSON null or a record that
    is not an object gives NULL.
    """
    if '"' in key and "'" in key:
        # No variant path can quote such a key.
        fields = F.try_variant_get(record, "$", "map<string,variant>")
        return F.try_variant_get(fields[key], "$", "string")
    return F.try_variant_get(record, key_path(key), "string")


def parse_event_time(text: Column) -> Column:
    """Read an event-time text as ``timestamp_ntz``; anything unreadable gives NULL."""
    normalised = F.regexp_replace(text, EVENT_TIME_PATTERN, "$1 $2$3")
    return F.when(text.rlike(EVENT_TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def top_level_keys(record: Column) -> Column:
    """Sorted top-level keys of an object record; NULL for other values."""
    return F.when(
        F.schema_of_variant(record).startswith("OBJECT"),
        F.array_sort(F.map_keys(F.try_variant_get(record, "$", "map<string,variant>"))),
    )
