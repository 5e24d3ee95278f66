"""Two-pass shuffle of a table into training shards, using only Spark expressions.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform
random permutation of all rows, which is split into shards whose row counts differ by at most one.
Each row crosses the network once, and the buckets are distributed evenly across tasks. Only the
rows of hot keys that would skew a bucket go through an extra step, which rehashes each row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfscope.operators.ordered import OrderedGroups
from shelfscope.operators.skew import broadcast_if_small
from shelfscope.session import materialize_as_table

# Per-row memory overhead, which keeps buckets of tiny rows bounded too.
_ROW_OVERHEAD_BYTES = 256

# In a bucket of n rows, a row moves about ln(n) times; 64 moves have a probability below 10^-20.
_MAX_MOVES = 64

# Fraction of a bucket that one key's rows may fill before they are rehashed individually.
_SKEW_THRESHOLD = 1 / 8

_COPIES_PER_RUN = 10_000


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    size: Column,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Shuffle the rows, write them as Parquet to ``path``/shard=N, and return the written table.

    Each file is sorted by ``slot`` (see ``assign_shuffled_slots``). ``path`` must not exist yet.
    """
    assigned = assign_shuffled_slots(df, n_shards, size, key, seed, bucket_bytes)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(assigned.schema).parquet(path)


def assign_shuffled_slots(
    df: DataFrame,
    n_shards: int,
    size: Column,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    ``size`` is the row size in bytes, with null treated as 0. Assignments depend only on the rows
    and the arguments, not on the cluster or the input partitioning. Nulls in ``key`` are treated as
    ordinary values. Every row gets its own slot, however often its key or the whole row repeats.
    Existing ``shard`` and ``slot`` columns are replaced, and all others are kept.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    hashed_rows = df.select(
        struct("*").alias("row"),
        xxhash64(lit(seed).cast("bigint"), *key).alias("draw"),
        (zeroifnull(size).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
    )
    hashed_rows, hashes = _rehash_hot_keys(hashed_rows, bucket_bytes * _SKEW_THRESHOLD)
    n_rows, n_bytes = hashes.agg(count("*"), zeroifnull(F.sum("size"))).first()
    n_buckets = max(math.ceil(n_bytes / bucket_bytes), 1)
    bucket = pmod("draw", lit(n_buckets)).cast("int").alias("bucket")
    n_tasks = min(n_buckets, _get_num_partitions(df))

    counts = (
        hashes.groupBy(bucket).agg(count("*").alias("n")).withColumn("table", lit(0))
    )
    bucket_offsets = OrderedGroups(counts, ["table"], ["bucket"]).with_running_total(
        "end", col("n")
    )
    permutations = fisher_yates(
        bucket_offsets.drop("table").repartitionById(n_tasks, "bucket"), seed
    )

    bucketed = hashed_rows.select("row", "draw", bucket)
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    )
    bucketed = bucketed.repartitionById(n_tasks, "bucket").withColumn(
        "arrival", index_in_bucket
    )
    assigned = bucketed.join(permutations.hint("merge"), "bucket").selectExpr(
        "row",
        "end - n + places[arrival] AS position",
        f"int(position * {n_shards} div {max(n_rows, 1)}) AS shard",
        f"position - (shard * {n_rows}L + {n_shards - 1}) div {n_shards} AS slot",
    )
    data_columns = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return assigned.select(
        *(col("row")[name].alias(name) for name in data_columns), "slot", "shard"
    )


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``, the shuffled position of each of the n items, to ``(bucket, n)`` rows.

    Step i of the shuffle swaps position i with a random target from 0 to i. Spark arrays are
    immutable, so each item is traced through the swaps instead, which takes linear time. Item i
    first moves to the target of step i. Whenever a later step j targets its current position, it
    moves to position j.
    """
    steps = buckets.withColumn(
        "step", explode(sequence(lit(0), col("n").cast("int") - 1))
    )
    step_hash = xxhash64(lit(seed).cast("bigint"), "bucket", "step")
    steps = steps.withColumn("drawn", pmod(step_hash, col("step") + 1).cast("int"))
    target_window = Window.partitionBy("bucket", "drawn").orderBy("step")
    steps = steps.withColumn("next_draw", lead("step").over(target_window))

    # Emit two rows per step: one for its own position, recording where that item moves, and one
    # for its swap target, recording which step selected it.
    swap_events = steps.selectExpr(
        *buckets.columns,
        """stack(2, step, drawn, next_draw, NULL, drawn, NULL, NULL, nullif(step, drawn))
           AS (place, drawn, next_draw, drawn_by)""",
    )
    transition = struct(
        "place", *(F.min(name).alias(name) for name in swap_events.columns[-3:])
    )
    transitions = swap_events.groupBy(*buckets.columns, "place").agg(
        transition.alias("fate")
    )
    transitions = transitions.groupBy(*buckets.columns).agg(
        sort_array(collect_list("fate")).alias("fates")
    )
    return transitions.selectExpr(
        *buckets.columns,
        f"""transform(fates, item -> IF(item.next_draw IS NULL, item.drawn, aggregate(
                sequence(1, {_MAX_MOVES}),
                item.next_draw,
                (place, move) -> coalesce(fates[place].drawn_by, place),
                place -> IF(fates[place].drawn_by IS NULL, place, raise_error('try another seed'))
            ))) AS places""",
    )


def _rehash_hot_keys(
    hashed_rows: DataFrame, max_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Rehash rows that share a ``draw`` hash and together exceed ``max_bytes``.

    Returns all rows, and a materialized table of just their ``draw`` and ``size``.
    """
    hashes = materialize_as_table(hashed_rows.drop("row"))
    is_hot = (count("*") > 1) & (F.sum("size") > max_bytes)
    hot_keys = (
        hashes.groupBy("draw").agg(is_hot.alias("is_crowded")).filter("is_crowded")
    )
    hot_keys = materialize_as_table(hot_keys.select("draw"))
    if hot_keys.isEmpty():
        return hashed_rows, hashes

    hot_keys = broadcast_if_small(hot_keys)
    rehashed = materialize_as_table(
        _rehash_per_row(hashed_rows.join(hot_keys, "draw", "left_semi"))
    )
    return tuple(
        df.join(hot_keys, "draw", "left_anti").unionByName(rehashed.select(df.columns))
        for df in (hashed_rows, hashes)
    )


def _rehash_per_row(hashed_rows: DataFrame) -> DataFrame:
    """Salt each row's ``draw`` hash with its content and its index among duplicate rows.

    Duplicate rows are indistinguishable, so they are counted map-side and then regenerated in
    chunks that are distributed across tasks.
    """
    row_counts = hashed_rows.groupBy("row", "draw", "size").agg(count("*").alias("n"))
    chunks = row_counts.selectExpr(
        "row",
        "xxhash64(draw, to_json(row)) AS draw",
        "size",
        "n",
        f"explode(sequence(0, n - 1, {_COPIES_PER_RUN})) AS first",
    )
    copy_indices = sequence("first", least(col("first") + _COPIES_PER_RUN, "n") - 1)
    copies = chunks.repartition(
        _get_num_partitions(hashed_rows), "draw", "first"
    ).withColumn("copy", explode(copy_indices))
    return copies.select("row", xxhash64("draw", "copy").alias("draw"), "size")


def _get_num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
