"""Test that shards contain every row exactly once, in standard Fisher-Yates shuffle order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, octet_length, spark_partition_id

from shelfscope.llm.sharding import fisher_yates, assign_shuffled_slots, write_shards
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
)


def assert_shards_balanced_and_contiguous(sharded_df, n_shards):
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1


def test_permutation_matches_sequential_fisher_yates(spark):
    buckets_df = create_df(
        spark, "bucket int, n bigint", enumerate([1, 2, 3, 10, 5000])
    )
    steps_df = buckets_df.selectExpr(
        "bucket", "explode(sequence(0, int(n) - 1)) AS step"
    )
    swaps = collect_sorted_rows(
        steps_df.selectExpr("*", "pmod(xxhash64(7L, bucket, step), step + 1)")
    )

    for bucket, n, positions in fisher_yates(buckets_df, seed=7).collect():
        items = list(range(n))
        for _, step, swap_index in (swap for swap in swaps if swap[0] == bucket):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items[position] for position in positions] == list(range(n))


def test_permutations_are_approximately_uniform(spark):
    permutations_df = fisher_yates(
        spark.range(4800).selectExpr("id AS bucket", "4 AS n"), seed=1
    )
    counts = [count for _, count in permutations_df.groupBy("places").count().collect()]
    assert len(counts) == 24
    assert 150 < min(counts) <= max(counts) < 250


def test_order_depends_on_seed_and_not_on_input_partitioning(spark):
    input_df = spark.range(3001).withColumn("text", lit("all texts are equal"))

    def assign_slots(df, seed):
        return assign_shuffled_slots(
            df, 7, lit(100), ["id", "text"], seed, bucket_bytes=100_000
        )

    # Use enough shuffle partitions to give each bucket its own, so bucket sizes can be measured.
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sharded_df = assign_slots(input_df, 1).checkpoint()
    assert_shards_balanced_and_contiguous(sharded_df, 7)
    assert (
        abs(sharded_df.corr("id", "slot")) < 0.1
        and abs(sharded_df.corr("id", "shard")) < 0.1
    )
    assert (
        max(
            size
            for _, size in sharded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 350
    )
    assert (
        collect_sorted_rows(sharded_df)
        == collect_sorted_rows(assign_slots(input_df.repartition(3), 1))
        != collect_sorted_rows(assign_slots(input_df, 2))
    )


def test_hot_key_does_not_skew_buckets(spark):
    # The null id has 12,000 duplicate rows, plus 1,000 that differ only in their source.
    input_df = spark.range(39_000).selectExpr(
        "IF(id < 13000, NULL, id) AS doc_id",
        "'same' AS text",
        "map('site', greatest(id, 11999)) AS source",
    )

    def assign_slots(df):
        return assign_shuffled_slots(
            df, 7, lit(100), bucket_bytes=1_000_000
        ).checkpoint()

    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sharded_df = assign_slots(input_df)
    partition_sizes = [
        size for _, size in sharded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 14 and max(partition_sizes) < 1.1 * 39_000 / 14
    assert_shards_balanced_and_contiguous(sharded_df, 7)

    def collect_row_counts(df, *columns):
        return Counter(df.select("doc_id", "text", "source.site", *columns).collect())

    assert collect_row_counts(sharded_df) == collect_row_counts(input_df)
    assert collect_row_counts(sharded_df, "shard", "slot") == collect_row_counts(
        assign_slots(input_df.repartition(3)), "shard", "slot"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_written_shards_contain_all_rows(spark, tmp_path, rows):
    docs_df = documents(spark, rows).withColumn("a.b", lit(1))
    stale_slot_df = docs_df.withColumn("Slot", lit("from an earlier run"))
    written_df = write_shards(
        stale_slot_df, str(tmp_path / "out"), 4, octet_length("text")
    )
    assert_same_rows(written_df.drop("shard", "slot").collect(), docs_df.collect())
    assert_shards_balanced_and_contiguous(written_df, 4)
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_plan_shuffles_rows_once_without_python_udfs(spark):
    plan = get_query_plan(
        assign_shuffled_slots(documents(spark, [(1, "a")]), 40, lit(1))
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert sum("row#" in node for node in exchanges) == 1
    assert "Python" not in plan and "Arrow" not in plan
