"""Skew-resistant window operators that do not need a whole group in one task.

A standard window sends all rows of a key to one task. Here the rows are range-partitioned by key
and sort order into evenly sized blocks, so that a hot key spans as many blocks as it needs,
regardless of its value distribution. One window runs within each block and a second over one
summary row per block and key; the carry-over from preceding blocks is then applied. The results
equal those of a standard window.

Null is treated as a regular key, and ``order`` must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfscope.operators.keyed import union_all
from shelfscope.session import materialize, get_partition_count

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Each method adds one column to them."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        # Range boundaries are sampled, so materialize to keep the block assignment stable.
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_block", spark_partition_id()
        )
        self._rows = materialize(partitioned).withColumn("_group", struct(*keys))
        # Partition by id to get one task per block; hashing could put several into one task.
        n_partitions = max(
            get_partition_count(self._rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        self._blocks = self._rows.repartitionById(n_partitions, "_block")
        self._columns = df.columns
        self._place = struct(*order)
        self._inside = Window.partitionBy("_block", "_group").orderBy(*order)
        self._across = Window.partitionBy("_group").orderBy("_block")

    def with_running_total(self, name: str, value: Column) -> DataFrame:
        """Add the inclusive cumulative sum of the non-null ``value`` within each key."""
        totals = self._summaries(self._rows, total=F.sum(value))
        carry = F.sum("total").over(self._across.rowsBetween(*_PRECEDING_FRAME))
        local_sum = F.sum(value).over(self._inside.rowsBetween(*_CUMULATIVE_FRAME))
        return self._finish(
            self._blocks, totals, carry, name, local_sum + zeroifnull("_carried")
        )

    def with_row_number(self, name: str) -> DataFrame:
        """Add the 1-based row number within each key, as a bigint."""
        return self.with_running_total(name, lit(1))

    def with_batch_number(self, name: str, size: int) -> DataFrame:
        """Add a 1-based batch number, splitting each key into batches of ``size`` rows in order."""
        if size < 1:
            raise ValueError(f"a batch needs at least one row, not {size}")
        return self.with_row_number(name).withColumn(
            name, expr(f"(`{name}` - 1) div {size} + 1")
        )

    def with_previous(self, name: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` among the key's preceding rows, or null."""
        last_non_null = max_by(value, when(value.isNotNull(), self._place))
        summaries = self._summaries(self._rows, last=last_non_null)
        carry = last("last", ignorenulls=True).over(
            self._across.rowsBetween(*_PRECEDING_FRAME)
        )
        local_prev = last(value, ignorenulls=True).over(
            self._inside.rowsBetween(*_PRECEDING_FRAME)
        )
        return self._finish(
            self._blocks, summaries, carry, name, coalesce(local_prev, "_carried")
        )

    def with_run_number(self, name: str, column: str) -> DataFrame:
        """Add a 1-based number for each run of consecutive equal ``column`` values within a key."""
        value = struct(column)
        df = self._blocks.withColumn("_differs", value != lag(value).over(self._inside))
        df = df.withColumn(
            "_changes",
            count_if("_differs").over(self._inside.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        summaries = self._summaries(
            df,
            first=min_by(value, self._place),
            last=max_by(value, self._place),
            changes=F.max("_changes"),
        )
        starts_run = ~col("first").eqNullSafe(lag("last").over(self._across))
        summaries = summaries.withColumn(
            "runs", starts_run.cast("bigint") + col("changes")
        )
        first_run = F.sum("runs").over(
            self._across.rowsBetween(*_CUMULATIVE_FRAME)
        ) - col("changes")
        run_number = coalesce("_carried", lit(1)) + col("_changes")
        return self._finish(df, summaries, first_run, name, run_number)

    @staticmethod
    def _summaries(df: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return df.groupBy("_block", "_group").agg(*agg_exprs)

    def _finish(
        self,
        df: DataFrame,
        summaries: DataFrame,
        carry: Column,
        name: str,
        result: Column,
    ) -> DataFrame:
        """Join in the carry-over from preceding blocks as ``_carried``, then add ``result``."""
        is_continuation = row_number().over(self._across) > 1
        carry_df = summaries.withColumns(
            {"_carried": carry, "continues": is_continuation}
        )
        # Only a block's first key can start in an earlier block, so at most one row per block.
        carry_df = broadcast(
            carry_df.filter("continues").select("_block", "_group", "_carried")
        )
        joined = df.join(carry_df, ["_block", "_group"], "left")
        return joined.select(*self._columns, result.alias(name))


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same keys at or before ``time_col``.

    ``order`` sorts the history and must start with its time column. The non-key history columns
    are added, and are null for unmatched rows. Null keys and times never match.
    """
    value_cols = [name for name in history.columns if name not in keys]
    states = history.select(
        *keys,
        col(order[0]).alias(time_col),
        struct(*order).alias("_tie_break"),
        struct(*value_cols).alias("_state"),
    )
    timeline = _interleave(df, states, keys, time_col, "_tie_break")
    forward_filled = timeline.with_previous("_found", col("_state"))
    return forward_filled.filter("_asks").select(*df.columns, "_found.*")


def with_cumulative_count(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the count of ``reference_df`` rows with the same keys and ``value_col`` <= the row's.

    Equivalent to counting range join matches, but computed as a running total. Null keys and
    values never match.
    """
    counts = reference_df.groupBy(*keys, value_col).agg(count("*").alias("_n"))
    totals = _interleave(df, counts, keys, value_col).with_running_total(
        name, zeroifnull("_n")
    )
    return totals.filter("_asks").select(*df.columns, name)


def _interleave(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *tie_breakers: str,
) -> OrderedGroups:
    """Union both tables and sort by ``order_col``, reference rows first on ties, avoiding a join.

    Tied ``df`` rows get the same result in any order, so a row hash spreads them across blocks.
    """
    timeline = union_all(
        reference_df.dropna(subset=[*keys, order_col]).withColumn("_asks", lit(False)),
        df.withColumns({"_asks": lit(True), "_spread": xxhash64(*df.columns)}),
    )
    return OrderedGroups(timeline, keys, [order_col, "_asks", *tie_breakers, "_spread"])
