"""Exact search for a text inside the keys and string values of JSON records.

Spark has no recursive walk over a VARIANT's keys, so the exact test is a
small Arrow-batched Python helper.  It only sees rows that can match: a
record whose raw text neither contains the needle nor any escape sequence
cannot contain it once decoded, so the JVM filters those out first.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embertrail.functions.json_fields import is_valid_json


def _contains_text(node, needle: str) -> bool:
    stack = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            if needle in item:
                return True
        elif isinstance(item, _Pairs):
            for key, value in item:
                if needle in key:
                    return True
                stack.append(value)
        elif isinstance(item, list):
            stack.extend(item)
    return False


class _Pairs(list):
    """Object members in document order, duplicates kept."""


def text_in_json(text: str, needle: str) -> bool:
    """True when ``needle`` occurs in a key or string value of the JSON ``text``."""
    try:
        node = json.loads(text, object_pairs_hook=_Pairs)
    except (ValueError, TypeError):
        return False
    return _contains_text(node, needle)


def json_contains_udf(needle: str):
    """A pandas UDF: does each JSON text hold ``needle`` in a key or string value?"""

    @F.pandas_udf("boolean")
    def _search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t is not None and text_in_json(t, needle))

    return _search


def may_contain(text: Column, needle: str) -> Column:
    """JVM-side prefilter: the raw text holds the needle or an escape sequence."""
    return text.contains(F.lit(needle)) | text.contains(F.lit("\\"))


def split_by_search(df: DataFrame, text_col: str, needle: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose JSON holds ``needle``, rows that do not), exactly.

    Only strictly valid records that pass the prefilter go through Python;
    a text that is not one strict JSON value holds no keys or strings.
    """
    text = F.col(text_col)
    candidate = F.coalesce(may_contain(text, needle) & is_valid_json(text), F.lit(False))
    candidates = df.where(candidate)
    others = df.where(~candidate)
    flagged = candidates.withColumn("__hit", json_contains_udf(needle)(text))
    hits = flagged.where(F.col("__hit")).drop("__hit")
    misses = flagged.where(~F.col("__hit")).drop("__hit").unionByName(others)
    return hits, misses
