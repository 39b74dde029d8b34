"""Table changes expressed as DataFrame transformations.

Parquet tables take no MERGE, UPDATE or DELETE, so each change computes the
table's new contents (or only the rows to add) and the caller writes it.
Keys are compared with plain SQL equality unless ``null_safe`` is asked for:
a NULL key part then never matches, exactly as in a SQL merge condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embertrail.operators.sizing import DEFAULT_BROADCAST_MAX_ROWS
from embertrail.sources.tables import ENHANCED_COLUMNS, EVENT_KEY


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for lk, rk in zip(keys, right_keys):
        term = left[lk].eqNullSafe(right[rk]) if null_safe else (left[lk] == right[rk])
        cond = term if cond is None else cond & term
    return cond


def rows_to_insert(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = EVENT_KEY,
    null_safe: bool = False,
    dedupe_source: bool = False,
    source_key_bound: int | None = None,
    time_range: tuple | None = None,
    time_column: str = "game_event_utc",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Source rows whose key the target lacks (``WHEN NOT MATCHED THEN INSERT``).

    Only the target's distinct keys take part, reduced map-side before the
    shuffle.  When the caller proves the source small (``source_key_bound``,
    an upper bound on its distinct keys, such as the row count of the batch
    it came from), the source keys are broadcast instead and the target is
    only scanned: its keys are semi-joined to them, and ``time_range`` (the
    batch's least and greatest event time) prunes the scan, so a merge of a
    small batch never shuffles the whole target.

    The source is not deduplicated unless ``dedupe_source``: two new rows
    with one key are both inserted, and a row with a NULL key part is new on
    every run unless ``null_safe``.
    """
    t_names = [f"__t_{k}" for k in keys]
    if source_key_bound is not None and source_key_bound <= broadcast_max_rows:
        scanned = target
        if time_range is not None:
            lo, hi = (_wall_clock_literal(t) for t in time_range)
            in_range = F.col(time_column).between(lo, hi)
            scanned = scanned.where(in_range | F.col(time_column).isNull() if null_safe else in_range)
        source_keys = F.broadcast(source.select(*[F.col(k).alias(f"__s_{k}") for k in keys]).distinct())
        probe = scanned.select(*[F.col(k).alias(t) for k, t in zip(keys, t_names)])
        semi = _key_match(probe, source_keys, t_names, [f"__s_{k}" for k in keys], null_safe)
        target_keys = F.broadcast(probe.join(source_keys, semi, "left_semi").distinct())
    else:
        target_keys = target.select(*[F.col(k).alias(t) for k, t in zip(keys, t_names)]).distinct()
    cond = _key_match(source, target_keys, keys, t_names, null_safe)
    new_rows = source.join(target_keys, cond, "left_anti")
    if dedupe_source:
        new_rows = new_rows.dropDuplicates(list(keys))
    return new_rows


def _wall_clock_literal(value) -> Column:
    """A zoneless timestamp literal, independent of the session and process time zones."""
    return F.lit(str(value)).cast("timestamp_ntz")


def insert_shape(rows: DataFrame, insert_columns: Sequence[str] = ENHANCED_COLUMNS) -> DataFrame:
    """Shape rows for the enriched table; columns left out of ``insert_columns`` become NULL."""
    out = []
    for name in ENHANCED_COLUMNS:
        if name in insert_columns:
            out.append(F.col(name))
        else:
            out.append(F.lit(None).cast(rows.schema[name].dataType).alias(name))
    return rows.select(*out)


def update_matched(
    target: DataFrame,
    source_keys: DataFrame,
    column: str,
    value: Column,
    keys: Sequence[str] = EVENT_KEY,
) -> DataFrame:
    """Target with ``column`` set to ``value`` on rows whose key appears in ``source_keys``.

    Source keys are made distinct first, so several matching source rows set
    the value once and target rows are never multiplied or dropped.
    """
    marked = source_keys.select(*[F.col(k).alias(f"__s_{k}") for k in keys]).distinct().withColumn("__matched", F.lit(True))
    cond = _key_match(target, marked, keys, [f"__s_{k}" for k in keys], False)
    joined = target.join(marked, cond, "left_outer")
    updated = F.when(F.col("__matched"), value).otherwise(F.col(column))
    return joined.select(*[updated.alias(c) if c == column else F.col(c) for c in target.columns])


def upsert(target: DataFrame, source: DataFrame, rank: Column, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Target rows with the other columns of the source row of the same key, and source rows with new keys.

    Of several source rows with one key, the first by ``rank`` counts.
    Repeated target rows stay repeated.  Source rows with a null key part
    match nothing and are all added.  One join serves both parts.
    """
    others = [c for c in target.columns if c not in keys]
    whole = None
    for key in keys:
        whole = F.col(key).isNotNull() if whole is None else whole & F.col(key).isNotNull()
    values = F.struct(*others)
    single = source.where(whole).groupBy(*keys).agg(F.min_by(values, rank).alias("__new"))
    new = single.unionByName(source.where(~whole).select(*keys, values.alias("__new")))
    new = new.select(*(F.col(k).alias(f"__s_{k}") for k in keys), "__new")
    joined = target.join(new, _key_match(target, new, keys, [f"__s_{k}" for k in keys], False), "full_outer")
    there = F.col("__new").isNotNull()
    columns = {k: F.when(there, F.col(f"__s_{k}")).otherwise(F.col(k)) for k in keys}
    columns |= {c: F.when(there, F.col(f"__new.{c}")).otherwise(F.col(c)) for c in others}
    return joined.select(*(columns[c].alias(c) for c in target.columns))


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true; rows where it is NULL stay."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def dedupe_by_key(table: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """One row per key, NULL key parts equal to each other; the other columns come from one row."""
    others = [c for c in table.columns if c not in keys]
    picked = table.groupBy(*keys).agg(F.any_value(F.struct(*others)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])

