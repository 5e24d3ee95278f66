"""Key-based deduplication, change detection and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    max_by,
    min_by,
    struct,
    when,
)

from shelfscope.operators.skew import broadcast_if_small


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key; nulls sort first.

    Uses an aggregation instead of a window, so each task shuffles at most one row per hot key.
    """
    return _select_one_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _select_one_per_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` (one row per key) into ``target``; nulls overwrite existing values."""
    _, unmatched = split_by_keys(target, changes, keys)
    return union_all(unmatched, changes)


def split_by_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into (matched, unmatched) rows by whether their key is in ``changes``.

    The changed keys are broadcast if their measured size allows, which avoids shuffling ``target``.
    """
    changed_keys = broadcast_if_small(changes.select(struct(*keys).alias("_key")))
    same_key = struct(*keys) == col("_key")
    return target.join(changed_keys, same_key, "semi"), target.join(
        changed_keys, same_key, "anti"
    )


def changed_fields(new: Column, old: Column, fields: Sequence[str]) -> Column:
    """Return the names of ``fields`` that differ between two structs, using null-safe equality."""
    names = (when(~new[field].eqNullSafe(old[field]), field) for field in fields)
    return array_compact(array(*names))


def classify_change(new: Column, old: Column) -> Column:
    """Classify the change from struct ``old`` to ``new`` as insert, update, unchanged or unseen."""
    return (
        when(old.isNull(), "insert")
        .when(new.isNull(), "unseen")
        .when(new == old, "unchanged")
        .otherwise("update")
    )


def compare_by_key(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compare two DataFrames, each unique on ``keys``, using a full outer join.

    Returns the keys, each side's ``fields`` as the structs ``new`` and ``old`` (null if the key is
    missing from that side), the ``change`` type, and any remaining columns of ``incoming``.
    """
    new = incoming.withColumn("new", struct(*fields)).drop(*fields)
    old = existing.select(*keys, struct(*fields).alias("old"))
    joined = new.join(old, list(keys), "full")
    return joined.withColumn("change", classify_change(col("new"), col("old")))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(agg_expr.alias("_row"))
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
