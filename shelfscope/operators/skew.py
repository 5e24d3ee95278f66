"""Joins for skewed data, where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when one side was just aggregated by the join key. That pattern is common here ("the
latest page of each url", "the first row of each name"), so these joins are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

SALTS_COLUMN = "_salts"
_SALT_COLUMN = "_salt"
_MIN_SALTS = 64

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_THRESHOLD = 0.25
# Number of keys tracked and reported by the top-k sketch of each shuffle partition.
_TRACKED_KEYS, _REPORTED_KEYS = 64, 16

BROADCAST_BYTES = 32 << 20


class SaltedGroups:
    """Aggregate by key, then join the result back to every row using a salted join.

    Rows are salted by a hash of the ``spread_by`` columns, which should vary within a key. A key's
    result is replicated only for the salts present in its rows, so a single-row key needs one copy,
    while a hot key is spread across all shuffle partitions. Null is treated as a regular key.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str | Column]
    ):
        self._keys = list(keys)
        self._spread_by = spread_by
        self._rows = _add_salt(
            rows, spread_by, max(get_shuffle_partitions(rows), _MIN_SALTS)
        )

    def agg(self, *aggregates: Column) -> DataFrame:
        """Return one row per key with the ``aggregates``, plus ``SALTS_COLUMN`` for ``attach``."""
        return self._rows.groupBy(*self._keys).agg(
            collect_set(_SALT_COLUMN).alias(SALTS_COLUMN), *aggregates
        )

    def attach(self, aggregated: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows with ``aggregated``, which must be derived from the result of ``agg``."""
        join_keys = [_SALT_COLUMN, *self._keys]
        aliases = {key: f"_other_{key}" for key in join_keys}
        replicated = aggregated.withColumn(
            _SALT_COLUMN, explode(SALTS_COLUMN)
        ).withColumnsRenamed(aliases)
        conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
        return self._rows.join(replicated, conditions, how).drop(
            _SALT_COLUMN, SALTS_COLUMN, *aliases.values()
        )

    def with_aggregate(
        self, name: str, aggregate: Column, ranged: bool = False
    ) -> DataFrame:
        """Add the per-key ``aggregate`` to every row.

        Hot keys are salted via ``agg`` and ``attach``, which takes three shuffles; other keys use a
        single window. The rows are read more than once, so they should be a scan or materialized.
        If ``ranged`` is true, the window's input is range-partitioned by key.
        """
        rows = self._rows.drop(_SALT_COLUMN)
        is_hot = build_hot_key_predicate(rows, self._keys)
        hot_groups = SaltedGroups(rows.filter(is_hot), self._keys, self._spread_by)
        non_hot_rows = rows.filter(~is_hot)
        if ranged:
            non_hot_rows = non_hot_rows.repartitionByRange(*self._keys)
        non_hot_rows = non_hot_rows.withColumn(
            name, aggregate.over(Window.partitionBy(*self._keys))
        )
        return non_hot_rows.unionByName(
            hot_groups.attach(hot_groups.agg(aggregate.alias(name)))
        )


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Detect hot keys and return a non-nullable predicate that matches their rows.

    Each task emits only a small sketch per shuffle partition. Counts are approximate, so a key near
    the threshold may be classified either way, but all rows of a key are classified alike.
    """
    n_partitions = get_shuffle_partitions(rows)
    key_hash = xxhash64(*keys)
    top_keys = call_function(
        "approx_top_k", key_hash, lit(_REPORTED_KEYS), lit(_TRACKED_KEYS)
    )
    sketches = (
        rows.groupBy(pmod(key_hash, lit(n_partitions)))
        .agg(count("*").alias("n_rows"), top_keys.alias("frequent"))
        .collect()
    )
    threshold = max(
        _HOT_KEY_THRESHOLD * sum(sketch.n_rows for sketch in sketches) / n_partitions,
        _MIN_SALTS,
    )
    return key_hash.isin(
        [
            value
            for sketch in sketches
            for value, n_rows in sketch.frequent
            if n_rows > threshold
        ]
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Equi-join (left or inner) skewed ``rows`` with a ``table`` that has few rows per key.

    Neither side has to be small. ``rows`` is read twice, so it should be a scan or materialized.
    """
    groups = SaltedGroups(rows, keys, spread_by)
    return groups.attach(groups.agg().join(table, list(keys)), how)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the size of ``table``, serialized as JSON, is at most ``BROADCAST_BYTES``.

    This triggers a job, so ``table`` should be a scan or materialized.
    """
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if its measured size is within the broadcast limit."""
    return broadcast(table) if fits_broadcast(table) else table


def measured_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, otherwise fall back to ``skew_join``."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return skew_join(rows, table, keys, spread_by, how)


def lookup_in_place(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join wide or streaming ``rows`` with a configuration table.

    A table of up to ``BROADCAST_BYTES`` is broadcast to avoid shuffling the rows. A larger one is
    replicated once per salt for a shuffle join.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), "left")
    replicated = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), lit(_MIN_SALTS - 1)))
    )
    return (
        _add_salt(rows, spread_by, _MIN_SALTS)
        .join(replicated, [*keys, _SALT_COLUMN], "left")
        .drop(_SALT_COLUMN)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(
    rows: DataFrame, spread_by: Sequence[str | Column], n_salts: int
) -> DataFrame:
    return rows.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*spread_by), lit(n_salts)).cast("int")
    )
