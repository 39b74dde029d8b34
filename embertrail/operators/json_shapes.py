"""Which keys and value types JSON records carry, month by month.

A value is named by its JSON Pointer, with ``*`` for any array position.
Records are counted by their whole list of values first; few such lists occur,
so hardly anything is shuffled.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embertrail.functions.json_fields import field_text, parse_event_time
from embertrail.operators.views import computed_once, with_record

VALUES_TYPE = T.ArrayType(T.StructType().add("path", "string").add("json_type", "string"))

# Type names of parsed values; numbers are the rest.
_TYPE_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT: object, array, string, number, boolean or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def _value(path: Column, kind: Column) -> Column:
    return F.struct(path.alias("path"), kind.alias("json_type"))


def _values_of(text: str) -> list[tuple[str, str]]:
    """Distinct path and type of every value in a JSON text."""
    found = {}
    waiting = [("", json.loads(text, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        found[path, _TYPE_NAMES.get(type(value), "number")] = None
        if isinstance(value, dict):
            waiting += [(f"{path}/{key.replace('~', '~0').replace('/', '~1')}", v) for key, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}/*", v) for v in value]
    return sorted(found)


@F.pandas_udf(VALUES_TYPE)
def _nested_values(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else [{"path": p, "json_type": t} for p, t in _values_of(text)])


def record_values(raw: DataFrame, text_col: str = "raw_log") -> DataFrame:
    """Each record's ``month`` and ``values``: the distinct path and type of everything in it.

    Flat records are read on the JVM; only those with an object or array
    inside go to Python.  A text that is not valid JSON has the single type
    ``invalid`` and no month.
    """
    record = F.col("__record")
    fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
    pointer = lambda key: F.concat(F.lit("/"), F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))
    inside = F.transform(fields, lambda field: _value(pointer(field["key"]), json_type(field["value"])))
    read = computed_once(
        with_record(raw, text_col).select("__record"),
        __type=F.when(record.isNull(), "invalid").otherwise(json_type(record)),
        __time=parse_event_time(field_text(record, "datetime_iso8601")),
        __inside=inside,
    )
    nested = (F.col("__type") == "array") | F.exists("__inside", lambda v: v["json_type"].isin("object", "array"))
    flat = F.array_sort(F.concat(F.array(_value(F.lit(""), F.col("__type"))), F.coalesce("__inside", F.array().cast(VALUES_TYPE))))
    return read.select(
        F.trunc(F.to_date("__time"), "month").alias("month"),
        F.coalesce(_nested_values(F.when(nested, F.to_json(record))), flat).alias("values"),
    )


def schema_history(raw: DataFrame, text_col: str = "raw_log") -> DataFrame:
    """Per month, path and type: the records with such a value, and their share of the month's records."""
    lists = record_values(raw, text_col).groupBy("month", "values").agg(F.count("*").alias("records"))
    counts = (
        lists.select("month", "records", F.inline("values"))
        .groupBy("month", "path", "json_type")
        .agg(F.sum("records").alias("records"))
    )
    # Every record has exactly one value with the empty path: itself.
    all_records = F.sum(F.when(F.col("path") == "", F.col("records"))).over(Window.partitionBy("month"))
    return counts.select("month", "path", "json_type", "records", (F.col("records") / all_records).alias("share"))
