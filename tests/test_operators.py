"""Tests comparing the generic operators with plain Spark or Python reference implementations."""

import random
import re
import unicodedata
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from shelfscope.operators import (
    components,
    grids,
    keyed,
    ordered,
    similarity,
    skew,
    word_model,
)
from shelfscope.operators.components import find_connected_components
from shelfscope.operators.ordered import OrderedGroups
from shelfscope.operators.skew import SaltedGroups, skew_join
from shelfscope.sources.tables import SHEET_ROWS
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def events(spark):
    """Return events with a hot key, a null key, tied timestamps and null values."""
    rng = random.Random(1)
    start = datetime(2024, 3, 9, 23, 55)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            event_id,
            start + timedelta(seconds=20 * rng.randrange(40)),
            rng.choice([None, None, -300, 0, 5, 5, 5, 5, 10**12]),
        )
        for event_id in range(-50, 350)
    ]
    return create_df(
        spark, "key string, id bigint, at timestamp_ntz, value bigint", rows
    )


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE and automatic broadcast joins so small inputs still shuffle across tasks."""
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        yield


@pytest.fixture(params=[["id"], ["at", "id"]], ids="-".join)
def order(request):
    return request.param


def unsalted_window(order_cols):
    return Window.partitionBy("key").orderBy(*order_cols)


def assert_df_equal(actual_df, expected_df):
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        row[1]
        for row in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_with_batch_number_matches_unsalted_window(events, order):
    expected_df = events.withColumn(
        "x", ceil(row_number().over(unsalted_window(order)) / 10)
    )
    assert_df_equal(
        OrderedGroups(events, ["key"], order).with_batch_number("x", 10), expected_df
    )


def test_with_previous_matches_unsalted_window(events, order):
    preceding_window = unsalted_window(order).rowsBetween(Window.unboundedPreceding, -1)
    for value in (col("value"), when(col("id") % 100 == 0, col("id"))):
        expected_df = events.withColumn(
            "x", last(value, ignorenulls=True).over(preceding_window)
        )
        assert_df_equal(
            OrderedGroups(events, ["key"], order).with_previous("x", value), expected_df
        )


def test_with_run_number_matches_unsalted_window(events, order):
    window = unsalted_window(order)
    is_run_start = ~array("value").eqNullSafe(lag(array("value")).over(window))
    expected_df = events.withColumn("x", is_run_start).withColumn(
        "x", count_if("x").over(window)
    )
    assert_df_equal(
        OrderedGroups(events, ["key"], order).with_run_number("x", "value"), expected_df
    )


def test_as_of_join_matches_brute_force(events):
    history_df = events.filter(col("id") % 9 == 0)
    query_time = when(col("id") != 1, col("at")).alias("asked_at")
    queries_df = events.select("key", col("id").alias("ask"), query_time)
    history_rows = history_df.collect()

    def get_expected_match(query):
        key_matches = [
            row
            for row in history_rows
            if query.key and query.asked_at and row.key == query.key
        ]
        candidates = [
            (row.at, row.id) for row in key_matches if row.at <= query.asked_at
        ]
        return query.ask, max(candidates, default=(None, None))[1]

    joined_df = ordered.as_of_join(
        queries_df, history_df, ["key"], "asked_at", ["at", "id"]
    )
    assert collect_sorted_rows(joined_df, "ask", "id") == sorted(
        map(get_expected_match, queries_df.collect())
    )


def test_cumulative_count_matches_brute_force(events):
    reference_df = events.filter(col("id") % 3 == 0)
    reference_rows = reference_df.dropna().collect()

    def get_expected_count(row):
        has_value = row.value is not None
        return row.id, sum(
            has_value and ref.key == row.key and ref.value <= row.value
            for ref in reference_rows
        )

    counts_df = ordered.with_cumulative_count(
        events, reference_df, ["key"], "value", "n"
    )
    assert collect_sorted_rows(counts_df, "id", "n") == sorted(
        map(get_expected_count, events.collect())
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_regular_join(spark, events, how):
    lookup_df = create_df(
        spark,
        "key string, x int",
        [("hot", 1), ("a", 2), ("a", 3), (None, 4), ("z", 5)],
    )
    assert_df_equal(
        skew_join(events, lookup_df, ["key"], ["id"], how),
        events.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("join", [skew.lookup_in_place, skew.measured_lookup])
@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_only_small_tables_are_broadcast(
    spark, events, monkeypatch, join, limit, is_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    lookup_df = create_df(spark, "key string, x int", [("hot", 1), ("a", 2), (None, 4)])
    joined_df = join(events, lookup_df, ["key"], ["id"])
    assert_df_equal(joined_df, events.join(lookup_df, "key", "left"))
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


def test_salted_groups_treat_null_as_a_key(events):
    groups = SaltedGroups(events, ["key"], ["id"])
    expected_df = events.withColumn("x", F.min("id").over(Window.partitionBy("key")))
    assert_df_equal(groups.attach(groups.agg(F.min("id").alias("x"))), expected_df)


@pytest.mark.parametrize("crowded", ["hot", None])
def test_with_aggregate_handles_hot_and_regular_keys(events, crowded):
    df = events.withColumn(
        "key", when(col("key") == "hot", crowded).otherwise(col("key"))
    )
    assert (crowded,) in collect_sorted_rows(
        df.filter(skew.build_hot_key_predicate(df, ["key"])), "key"
    )
    for input_df in (df, df.filter("id < 100"), df.limit(0)):
        expected_df = input_df.withColumn(
            "x", F.sum("value").over(Window.partitionBy("key"))
        )
        groups = SaltedGroups(input_df, ["key"], ["id"])
        assert_df_equal(groups.with_aggregate("x", F.sum("value")), expected_df)


@pytest.mark.parametrize(("partitions", "hot"), [(2, [-2]), (200, [-2, -1])])
def test_hot_key_threshold_scales_with_partition_size(spark, partitions, hot):
    key = (
        when(col("id") % 5 == 0, -2).when(col("id") % 200 == 1, -1).otherwise(col("id"))
    )
    df = spark.range(100_000).withColumn("key", key)
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        hot_df = df.filter(skew.build_hot_key_predicate(df, ["key"]))
    assert sorted({row.key for row in hot_df.collect()}) == hot


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", col("id") * (col("id") % 2))
    counts_df = df.groupBy("key").count()
    assert max_partition_share(df.join(counts_df, "key")) > 0.5
    assert max_partition_share(skew_join(df, counts_df, ["key"], ["id"])) < 0.2
    assert (
        max_partition_share(
            SaltedGroups(df, ["key"], ["id"]).with_aggregate("n", F.min("id"))
        )
        < 0.2
    )
    assert (
        max_partition_share(OrderedGroups(df, ["key"], ["id"]).with_row_number("n"))
        < 0.2
    )

    tied_df = df.withColumn("level", lit(1))
    assert (
        max_partition_share(
            ordered.with_cumulative_count(tied_df, tied_df, ["key"], "level", "n")
        )
        < 0.2
    )


def test_deduplication_keeps_latest_or_first_row_per_key(spark):
    df = create_df(
        spark, "v string, k int, n int", [("a", 1, 1), (None, 1, 2), ("c", None, None)]
    )
    assert collect_sorted_rows(keyed.latest_per_key(df, ["k"], ["n"])) == [
        (None, 1, 2),
        ("c", None, None),
    ]
    assert collect_sorted_rows(keyed.first_per_key(df, ["k"], ["n"])) == [
        ("a", 1, 1),
        ("c", None, None),
    ]


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target_df = create_df(spark, "k string, v int", [("a", 1), ("b", 2), ("n", None)])
    changes_df = create_df(
        spark, "k string, v int", [("a", None), ("A", 3), ("n", None)]
    )
    merged_df = keyed.merge_upsert(target_df, changes_df, ["k"])
    assert collect_sorted_rows(merged_df) == [
        ("A", 3),
        ("a", None),
        ("b", 2),
        ("n", None),
    ]
    assert collect_sorted_rows(
        keyed.merge_upsert(merged_df, changes_df, ["k"])
    ) == collect_sorted_rows(merged_df)
    assert dict(
        collect_sorted_rows(
            keyed.compare_by_key(changes_df, target_df, ["k"], ["v"]), "k", "change"
        )
    ) == {
        "A": "insert",
        "a": "update",
        "b": "unseen",
        "n": "unchanged",
    }


def test_patch_cells_applies_writes_and_is_idempotent(spark):
    sheets_df = create_df(
        spark, SHEET_ROWS, [(1, "t", 1, ["a", None, "c"]), (1, "t", 2, None)]
    )
    writes = [(1, "t", 1, 1, None), (1, "t", 1, 5, "e"), (1, "T", 1, 2, "b")]
    writes = create_df(spark, grids.CELL_SCHEMA, writes)
    patched_df = grids.patch_cells(sheets_df, writes)
    assert collect_sorted_rows(patched_df) == [
        (1, "T", 1, ["", "b"], 1),
        (1, "t", 1, ["", None, "c", "", "e"], 2),
        (1, "t", 2, None, 0),
    ]
    assert collect_sorted_rows(
        grids.patch_cells(patched_df, writes)
    ) == collect_sorted_rows(patched_df)


@pytest.mark.parametrize("rows_per_batch", ["1", "10000"])
def test_connected_components_of_chains_stars_and_cycles(
    spark, rows_per_batch, capsys, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", int(rows_per_batch))
    nodes = random.Random(2).sample(range(1000), 150)
    chain = nodes[:70]
    star = nodes[70:140]
    cycle = nodes[140:]
    edges = [
        *zip(chain, chain[1:]),
        *product(star[:1], star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        roots_df = find_connected_components(
            create_df(spark, "a int, b int", [*edges, *edges[:5], (None, 1)])
        )
    expected_components = (chain, star, cycle)
    assert collect_sorted_rows(roots_df) == sorted(
        (n, min(component))
        for component in expected_components
        for n in component
        if n > min(component)
    )

    # A size estimate that compounded on every iteration would stall the planner on long chains.
    roots_df.explain("cost")
    assert re.search(r"sizeInBytes=[0-9.]+ (B|KiB)", capsys.readouterr().out)


def jaccard_similarity(left, right):
    normalized = (
        "".join(unicodedata.normalize("NFKC", t).lower().split()) for t in (left, right)
    )
    left_trigrams, right_trigrams = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in normalized
    )
    return (
        len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)
        if left_trigrams and right_trigrams
        else 0
    )


@pytest.fixture(scope="module")
def names():
    rng = random.Random(3)
    stems = [
        "".join(rng.choices("가나다라ab12😀", k=rng.randint(3, 25))) for _ in range(60)
    ]
    variants = {
        stem[offset:] + suffix
        for stem in stems
        for offset in (0, 1)
        for suffix in ("", " Z", "xyz")
    }
    return sorted(
        variants
        | {"", "ab", "A B C", "ＡＢＣ", "abc", unicodedata.normalize("NFD", "한글날")}
    )


def test_similarity_self_join_matches_brute_force(spark, names):
    names_df = create_df(
        spark, "name string", [(name,) for name in [*names, *names[:9], None]]
    )
    expected = [
        (a, b, jaccard_similarity(a, b))
        for a, b in combinations(names, 2)
        if jaccard_similarity(a, b) >= 0.7
    ]
    assert (
        collect_sorted_rows(similarity.similarity_self_join(names_df, 0.7)) == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_similarity_join_matches_brute_force(spark, names, threshold):
    left, right = names[::2], names[::3]
    scored_pairs = [(a, b, jaccard_similarity(a, b)) for a, b in product(left, right)]
    input_dfs = (
        create_df(spark, "name string", [(name,) for name in side])
        for side in (left, right)
    )
    actual = collect_sorted_rows(similarity.similarity_join(*input_dfs, threshold))
    assert actual == [pair for pair in scored_pairs if pair[2] >= threshold]


def test_similarity_self_join_finds_pairs_at_threshold_despite_frequent_trigrams(spark):
    rng = random.Random(4)
    alphabet = [chr(0xAC00 + offset) for offset in range(9000)]
    pairs = []
    for n in [*[1, 2, 3] * 10, 9, 10, 18, 19, 36, 300]:
        # Each pair shares 8n of 10n trigrams: either each text has n unique ones, or one has 2n.
        base_text = "".join(rng.sample(alphabet, 10 * n + 2))
        pairs.append(
            rng.choice(
                [(base_text[n:], base_text[:-n]), (base_text[2 * n :], base_text)]
            )
        )
    paired_texts = [text for pair in pairs for text in pair]
    noise_texts = [
        text[start : start + 5] + "".join(rng.sample(alphabet, 6))
        for text in paired_texts[:60]
        for start in rng.choices(range(len(text)), k=300)
    ]
    for texts in (paired_texts, paired_texts + noise_texts):
        matches_df = similarity.similarity_self_join(
            create_df(spark, "name string", zip(texts)), 0.8
        )
        assert collect_sorted_rows(matches_df) == sorted(
            (*sorted(pair), 0.8) for pair in pairs
        )


def test_leave_one_out_score_matches_model_trained_without_example(spark):
    rows = [
        ("red apple", "fruit"),
        ("Green APPLE big", "fruit"),
        ("green tea", "drink"),
    ]
    rows += [("red tea rare", "drink"), (" ", "drink"), ("red soap", "home")]
    examples_df = create_df(spark, "text string, label string", rows)
    counts_df = word_model.count_words(examples_df, "text", "label")
    held_out_df = word_model.with_label_probabilities(
        examples_df, counts_df, "text", own_label="label"
    )
    probabilities = {row.text: row.chances for row in held_out_df.collect()}

    for text in ("Green APPLE big", "red soap", " "):
        is_held_out = col("text") == text
        train_counts_df = word_model.count_words(
            examples_df.filter(~is_held_out), "text", "label"
        )
        expected = (
            word_model.with_label_probabilities(
                examples_df.filter(is_held_out), train_counts_df, "text"
            )
            .first()
            .chances
        )
        assert probabilities[text] == pytest.approx(expected)


def test_label_probabilities_match_naive_bayes(spark):
    examples_df = create_df(
        spark, "text string, label string", [("a b", "x"), ("a", "x"), ("b c", "y")]
    )
    counts_df = word_model.count_words(examples_df, "text", "label")
    scored_df = word_model.with_label_probabilities(
        create_df(spark, "text string", [("a b new",)]), counts_df, "text"
    )
    x = 2 * (4 / 9) * (3 / 9)
    y = 1 * (2 / 8) * (3 / 8)
    assert scored_df.first().chances == pytest.approx(
        {"x": x / (x + y), "y": y / (x + y)}
    )


def test_word_model_supports_high_cardinality_labels(spark):
    examples_df = spark.range(30_003).selectExpr(
        "string(id % 10001) AS label", "concat('kind', label, ' size', id) AS text"
    )
    counts_df = word_model.count_words(examples_df, "text", "label").checkpoint()
    scored_df = word_model.with_label_probabilities(
        examples_df, counts_df, "text", own_label="label"
    )
    assert (
        scored_df.filter(
            word_model.most_likely_label(col("chances")) == col("label")
        ).count()
        == 30_003
    )
