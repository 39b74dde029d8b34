"""Staged files: listing, strict JSON reading and line scans.

A staging area is any set of files under one location.  Jobs take it as a
DataFrame of ``(file_name, last_modified, body)`` - the file's path relative
to the stage, its modification instant and its bytes - which
:func:`read_stage` builds from a directory with Spark's ``binaryFile``
source, and a staged-files table provides directly.

Reading rule for a JSON file: bytes are gunzipped when the name ends in
``.gz``; they must be valid UTF-8 and form exactly one strict JSON value
(no trailing content, duplicate keys or leading-zero numbers).  A file that
breaks a rule is rejected whole.  An accepted array gives one record per
element, any other value one record.
"""

from __future__ import annotations

import gzip
import json
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertrail.functions.json_fields import (
    field_text,
    parse_event_time,
    record_variant,
    wrap_parse,
    wrapped_is_valid,
)
from embertrail.functions.localtime import truncate_to_second
from embertrail.operators.sizing import spread_input

STAGE_COLUMNS = ("file_name", "last_modified", "body")
TYPED_COLUMNS = (
    "log_file_name",
    "log_file_row_id",
    "load_ltz",
    "datetime_iso8601",
    "user_event",
    "user_login",
    "ip_address",
)

REASON_GZIP = "not a valid gzip stream"
REASON_UTF8 = "not valid UTF-8"
# A VARIANT holds 128 MiB, and its encoding can be some times longer than the
# text, so an array from this length on is parsed element by element.
LARGE_TEXT_BYTES = 16 << 20
# A VARIANT rounds integers from this many digits on; their records keep the text they came with.
LONG_INTEGER = "[0-9]{39}"

REASON_JSON = "not exactly one strict JSON value (trailing content, duplicate key, leading zero or syntax)"


def read_stage(spark: SparkSession, stage_path: str, pattern: str | None = None) -> DataFrame:
    """Files under ``stage_path`` as ``(file_name, last_modified, body)``.

    ``file_name`` is the path relative to the stage.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return stage_rows(reader.load(stage_path), stage_path)


def stage_rows(binary_files: DataFrame, stage_path: str) -> DataFrame:
    """Map ``binaryFile`` rows (batch or streaming) to the staged-file shape.

    ``size`` comes from the file listing, so jobs that only list files never
    read their contents (the source prunes the unused ``content`` column).
    """
    root = stage_path.rstrip("/")
    root = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    root = "/" + root.lstrip("/") + "/"
    start = F.locate(root, F.col("path")) + F.lit(len(root))
    return binary_files.select(
        F.col("path").substr(start, F.lit(2**31 - 1)).alias("file_name"),
        F.col("modificationTime").alias("last_modified"),
        F.col("content").alias("body"),
        F.col("length").alias("size"),
    )


def list_files(files: DataFrame, prefix: str = "") -> DataFrame:
    """Files whose name starts with ``prefix``: name, size in stored bytes, modification time.

    The size is the listed one when the files come from a directory, else
    the length of the stored body.
    """
    picked = files.where(F.col("file_name").startswith(prefix)) if prefix else files
    size = F.col("size") if "size" in files.columns else F.length("body")
    return picked.select("file_name", size.cast("bigint").alias("size"), "last_modified")


def _gunzip_one(data):
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


def is_gzip_name(name: Column) -> Column:
    """True for names the reader gunzips (ending in ``.gz``)."""
    return name.endswith(".gz")


def decoded_files(files: DataFrame, split_arrays: bool = False) -> DataFrame:
    """Files with ``text`` (decoded UTF-8) or a ``reason`` for rejection.

    One pass over the files: only the bodies of ``.gz`` files are handed to
    Python for decompression; every other body stays on the JVM.  With
    ``split_arrays`` texts that are very large or have very long integers go there too, and come back as
    ``elements`` (the texts of the array's elements, still to be checked)
    instead of as ``text``, which is then empty.
    """
    packed = is_gzip_name(F.col("file_name"))
    apart = (F.octet_length("body") >= LARGE_TEXT_BYTES) | F.col("body").cast("string").rlike(LONG_INTEGER)
    handed = packed | apart if split_arrays else packed
    opened = files.withColumn("__opened", _opener(split_arrays)(F.when(handed, F.col("body")), packed))
    data = F.when(handed, F.col("__opened.data")).otherwise(F.col("body"))
    raw_text = data.cast("string")
    reason = F.when(data.isNull(), F.lit(REASON_GZIP)).when(~F.is_valid_utf8(raw_text), F.lit(REASON_UTF8))
    outcome = F.struct(
        reason.alias("reason"), F.when(reason.isNull(), raw_text).alias("text"), F.col("__opened.elements").alias("elements")
    )
    # Behind a one-element explode, filters on the outcome stay above the
    # Python step instead of being pushed below it and running it twice.
    return opened.select(*files.columns, F.explode(F.array(outcome)).alias("__decoded")).select(*files.columns, "__decoded.*")


def _opener(split_arrays: bool):
    """A pandas UDF: bodies, gunzipped where ``packed`` (null if that fails), and the elements of arrays to be split."""
    long_integer = re.compile(LONG_INTEGER.encode())

    def open_one(body: bytes | None, packed: bool) -> tuple[bytes | None, list[str] | None]:
        data = _gunzip_one(body) if packed and body is not None else body
        if split_arrays and data is not None and (len(data) >= LARGE_TEXT_BYTES or long_integer.search(data)):
            try:
                return b"", _array_elements(data.decode())
            except UnicodeDecodeError:
                pass
        return data, None

    @F.pandas_udf("data binary, elements array<string>")
    def opened(bodies: pd.Series, packed: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([open_one(b, p) for b, p in zip(bodies, packed)], columns=["data", "elements"])

    return opened


def _array_elements(text: str | None) -> list[str] | None:
    """Texts of the elements of a JSON array; None if it is broken.  Any other text is one element."""
    decoder = json.JSONDecoder(strict=False, parse_int=str, parse_float=str)
    blank = re.compile(r"[ \t\r\n]*")
    at = blank.match(text).end()
    if not text.startswith("[", at):
        return [text]
    elements = []
    at = blank.match(text, at + 1).end()
    try:
        while elements or not text.startswith("]", at):
            end = decoder.raw_decode(text, at)[1]
            elements.append(text[at:end])
            at = blank.match(text, end).end()
            if not text.startswith(",", at):
                break
            at = blank.match(text, at + 1).end()
    except (ValueError, RecursionError):
        return None
    closed = text.startswith("]", at) and blank.fullmatch(text, at + 1)
    return elements if closed else None


def parsed_files(files: DataFrame, spread: bool = True) -> DataFrame:
    """Per file: ``reason`` when rejected, else ``records`` (array of VARIANT, in file order) and their ``texts``.

    Files of a table with few partitions are spread over the cores first,
    unless the caller did so.  An array too large for one VARIANT is split
    first and each element parsed by itself, so only single records are
    bound to that size.  The text of a record with a very long integer is the
    one in the file, since a VARIANT rounds it.
    """
    decoded = decoded_files(spread_input(files) if spread else files, split_arrays=True)
    parsed = decoded.select(
        "*",
        F.explode(
            F.array(F.struct(wrap_parse(F.col("text")).alias("whole"), F.transform("elements", record_variant).alias("split")))
        ).alias("__parsed"),
    )
    whole, split = F.col("__parsed.whole"), F.col("__parsed.split")
    valid = wrapped_is_valid(whole, F.col("text")) | F.coalesce(F.forall(split, lambda record: record.isNotNull()), F.lit(False))
    value = F.try_variant_get(whole, "$[0]", "variant")
    records = F.coalesce(split, F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    accepted = F.when(F.col("reason").isNull() & valid, records)

    def text(record: Column, position: Column) -> Column:
        given = F.get("elements", position)
        return F.when(given.rlike(LONG_INTEGER), given).otherwise(F.to_json(record))

    return parsed.select(
        *files.columns,
        F.coalesce(F.col("reason"), F.when(~valid, F.lit(REASON_JSON))).alias("reason"),
        accepted.alias("records"),
        F.transform(accepted, text).alias("texts"),
    )


def file_records(parsed: DataFrame) -> DataFrame:
    """One row per record of each accepted file: file columns, 1-based ``position``, ``record`` VARIANT."""
    return _one_row_each(parsed, "records")


def _one_row_each(parsed: DataFrame, column: str) -> DataFrame:
    keep = [c for c in parsed.columns if c not in ("reason", "records", "texts", "body")]
    return parsed.where(F.col("reason").isNull()).select(
        *keep, F.posexplode(F.col(column)).alias("__pos", "record")
    ).select(*keep, (F.col("__pos") + 1).cast("bigint").alias("position"), "record")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files the strict reading rule rejects: name, modification time, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "last_modified", "reason")


def scan_json(files: DataFrame) -> DataFrame:
    """Records of staged JSON files in place: file_name, position, record as JSON text."""
    return record_texts(parsed_files(files.select(*STAGE_COLUMNS)))


def record_texts(parsed: DataFrame) -> DataFrame:
    """One row per record of each accepted file: file_name, 1-based position, record as JSON text."""
    return _one_row_each(parsed, "texts").select("file_name", "position", "record")


def typed_fields(record: Column) -> dict[str, Column]:
    """The typed event columns of a record (no record is filtered out)."""
    return {
        "datetime_iso8601": parse_event_time(field_text(record, "datetime_iso8601")),
        "user_event": field_text(record, "user_event"),
        "user_login": field_text(record, "user_login"),
        "ip_address": field_text(record, "ip_address"),
    }


def typed_records(records: DataFrame, load_ltz: Column | None) -> DataFrame:
    """File records as typed event rows with lineage (file name, position, load time)."""
    fields = typed_fields(F.col("record"))
    cols = [F.col("file_name").alias("log_file_name"), F.col("position").alias("log_file_row_id")]
    if load_ltz is not None:
        cols.append(truncate_to_second(load_ltz).cast("timestamp").alias("load_ltz"))
    cols += [expr.alias(name) for name, expr in fields.items()]
    extra = [c for c in records.columns if c not in ("file_name", "position", "record")]
    return records.select(*cols, *extra)


def scan_lineage(files: DataFrame, clock) -> DataFrame:
    """Typed rows of every record of accepted files, with file name, position and load time."""
    records = file_records(parsed_files(files.select(*STAGE_COLUMNS))).drop("last_modified")
    return typed_records(records, F.lit(clock).cast("timestamp"))


def scan_default(files: DataFrame) -> DataFrame:
    """Every line of every file: file_name, 1-based line_no, text before the first comma.

    Bodies are gunzipped by name and read as UTF-8; files that are not valid
    UTF-8 give no rows.  A CR before LF is dropped and a final empty piece
    after the last LF is not a line.
    """
    decoded = decoded_files(files.select(*STAGE_COLUMNS)).where(F.col("reason").isNull())
    body = F.regexp_replace(F.col("text"), r"\r?\n\z", "")
    lines = decoded.where(F.col("text") != "").select(
        "file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("__pos", "__line")
    )
    return lines.select(
        "file_name",
        (F.col("__pos") + 1).cast("bigint").alias("line_no"),
        F.substring_index(F.col("__line"), ",", 1).alias("field1"),
    )
