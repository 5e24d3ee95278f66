"""Tests for expected first-page titles and mismatch diagnosis: lookup joins and edge cases."""

import pytest
from pyspark.sql.functions import lit, size

from shelfscope.operators.skew import SALTS_COLUMN, SaltedGroups
from shelfscope.plans.search import matching, reconciliation
from shelfscope.sources.tables import SEARCH_CODES, SEARCH_PRODUCTS
from tests.support import create_df, get_query_plan, collect_sorted_rows, settings

SCENARIO_SCHEMA = (
    "book_id bigint, row_no bigint, platform string, price_limit double, "
    + ", ".join(f"{code} int" for code in SEARCH_CODES)
)


def codes(first_code):
    return first_code, *[0] * 11


@pytest.fixture
def attached(monkeypatch):
    """Record the lookup DataFrames (one row per key) replicated by salted joins during the test."""
    lookup_dfs = []
    original_attach = SaltedGroups.attach

    def spy_attach(groups, per_key, how="inner"):
        lookup_dfs.append(per_key)
        return original_attach(groups, per_key, how)

    monkeypatch.setattr(SaltedGroups, "attach", spy_attach)
    return lookup_dfs


def test_first_page_is_replicated_only_for_hot_keys(spark, attached):
    products = [(1, "a", 5, *codes(1)), (2, "b", 5, *codes(2)), (3, None, 6, *codes(2))]
    products += [(4, "no price", None, *codes(2)), (5, "no code", 5, *codes(None))]
    scenarios = [(1, n, "edge", 9.0, *codes(1)) for n in range(200)]
    scenarios += [(2, n, "edge", float(n), *codes(2)) for n in (4, 5, 6, 6)]
    scenarios += [(3, 1, "edge", 9.0, *codes(3)), (3, 2, "edge", 9.0, *codes(None))]
    searches_df = matching.prepare_searches(
        create_df(spark, SCENARIO_SCHEMA, scenarios)
    )

    result_df = reconciliation.with_expected_titles(
        searches_df, create_df(spark, SEARCH_PRODUCTS, products)
    )
    assert collect_sorted_rows(result_df, "book_id", "row_no", "expected_titles") == [
        *((1, n, ["a"]) for n in range(200)),
        *[(2, 4, []), (2, 5, ["b"]), (2, 6, ["b", None]), (2, 6, ["b", None])],
        *[(3, 1, []), (3, 2, [])],
    ]
    (pages_df,) = attached
    assert collect_sorted_rows(
        pages_df, "codes.plays_games", size(SALTS_COLUMN) > 1
    ) == [(1, True), (2, False)]


def diagnose_edge_case_page(spark):
    products = [(1, "a", 1, *codes(1)), (2, None, 2, *codes(1)), (3, "b", 3, *codes(1))]
    products += [(4, "dear", 99, *codes(1)), (5, "dear", 1, *codes(2))] * 2
    products += [(6, "no price", None, *codes(1)), (7, "no code", 1, *codes(None))]
    actual_titles = ["b", "a", "dear", "dear", "no price", "no code", "A", None]
    searches_df = matching.prepare_searches(
        create_df(spark, SCENARIO_SCHEMA, [(1, 7, "edge", 9.0, *codes(1))])
    )
    searches_df = searches_df.withColumns(
        {"expected_titles": lit(["a", None, "b"]), "titles": lit(actual_titles)}
    )
    return reconciliation.diagnose_mismatches(
        searches_df, create_df(spark, SEARCH_PRODUCTS, products)
    )


def test_each_mismatch_is_reported_once_despite_nulls_and_duplicates(spark):
    assert collect_sorted_rows(
        diagnose_edge_case_page(spark), "pos", "title", "cause"
    ) == [
        (1, "b", "misplaced"),
        (2, "a", "misplaced"),
        (3, "dear", "over_limit"),
        (4, "dear", "over_limit"),
        (5, "no price", "not_matching"),
        (6, "no code", "not_matching"),
        (7, "A", "unknown"),
        (8, None, "unknown"),
    ]


def test_misplaced_titles_are_not_looked_up(spark, attached):
    diagnose_edge_case_page(spark)
    lookup_titles = [collect_sorted_rows(lookup_df, "title") for lookup_df in attached]
    assert lookup_titles == [[("dear",), ("no code",), ("no price",)], [("dear",)]]


def test_known_titles_and_mismatches_join_with_one_shuffle_per_side(spark, attached):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        diagnose_edge_case_page(spark)
        assert get_query_plan(attached[0]).count("hashpartitioning") == 2
