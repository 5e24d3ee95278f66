"""Physical plan checks that ensure the jobs scale to large tables."""

import re
from datetime import date, datetime

import pytest

from shelfscope import registry
from shelfscope.plans.options.jobs import backfill_options
from shelfscope.sources.tables import DAILY_LISTING, OPTION_SCREENS
from shelfscope.statements import load_statement
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    collect_sorted_rows,
    save,
    settings,
)

QUERIES = registry.queries()


@pytest.fixture
def plan_for(spark, sample_tables):
    """Return a function that gets a query's plan with automatic broadcast joins disabled."""

    def get_plan(name):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return get_query_plan(QUERIES[name](spark, sample_tables))

    return get_plan


def find_plan_nodes(plan, node_pattern):
    return re.findall(rf"(?m)^\(\d+\) {node_pattern}\b.*(?:\n.+)*", plan)


@pytest.mark.parametrize(
    "name",
    [
        "listing_cards",
        "catalog_delta",
        "option_prices",
        "census_coverage",
        "result_mismatches",
    ],
)
def test_bodies_are_parsed_once_and_not_shuffled_by_key(plan_for, name):
    plan = plan_for(name)
    assert len(find_plan_nodes(plan, "MapInArrow")) == 1
    assert not [
        node
        for node in find_plan_nodes(plan, "Exchange")
        if "body#" in node and "hashpart" in node
    ]


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Record each DataFrame's plan just before it is checkpointed or written during the test."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_query_plan(df)) or action(df)

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


@pytest.mark.parametrize(
    "name",
    [
        *("price_audit", "review_queue", "verified_price_cells"),
        *("seller_scorecard", "lowest_offers", "seller_path_learning"),
    ],
)
def test_audit_never_sorts_or_aggregates_body_column(
    spark, odd_tables, plans_run, name
):
    final_plan = get_query_plan(QUERIES[name](spark, odd_tables))
    nodes = find_plan_nodes(
        "\n\n".join([*plans_run, final_plan]), r"(?:Sort\w*|\w+Aggregate|Window)"
    )
    assert nodes and not [node for node in nodes if "body#" in node]


def test_small_batch_does_not_shuffle_stored_catalog(spark, odd_tables, plans_run):
    QUERIES["stream_catalog_sync"](spark, odd_tables)
    passthrough_plan = plans_run[-1].partition("Union")[2].partition("Scan parquet")[0]
    assert (
        "BroadcastHashJoin LeftAnti" in passthrough_plan
        and "Exchange" not in passthrough_plan
    )


def test_backfill_does_not_recompute_expansion_on_write(spark, odd_tables, plans_run):
    QUERIES["option_backfill"](spark, odd_tables)
    assert "option_price#" in plans_run[-1] and "Join" not in plans_run[-1]


def test_backfill_shuffles_plain_rows_once_and_limits_file_count(
    spark, tmp_path, plans_run
):
    listing_rows = [
        (n, date(2024, 3, 1 + n % 20), f"우유 {n}", *["1"] * 6) for n in range(2000)
    ]
    input_paths = save(tmp_path, DAILY_LISTING, listing_rows), save(
        tmp_path, OPTION_SCREENS, []
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df = backfill_options(spark, *input_paths, str(tmp_path / "out"))
    assert collect_sorted_rows(report_df, "n_plain", "n_written") == [(100, 100)] * 20
    assert [
        len(find_plan_nodes(plan, "Exchange")) for plan in (plans_run[0], plans_run[-1])
    ] == [1, 0]
    assert len(list(tmp_path.glob("out/options/*/*/*.parquet"))) < 2 * 20


@pytest.mark.parametrize(
    "name",
    [
        "plain_listing_rows",
        "relisted_products",
        "scenario_expected_titles",
        "scenario_urls",
    ],
)
def test_tabular_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_for, name
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_for(name)
    )


def test_plain_products_are_shuffled_once_without_skew(plan_for):
    assert len(find_plan_nodes(plan_for("plain_listing_rows"), "Exchange")) == 1


@pytest.mark.parametrize(("n_rows", "is_salted"), [(3, False), (300, True)])
def test_plain_rows_match_with_and_without_salting(spark, tmp_path, n_rows, is_salted):
    day = date(2024, 3, 14)
    first_values = [None, "1,000", "DELIVERY", *[None] * 3]
    later_values = ["900"] * 6
    same_key_rows = [(n, day, "우유", *later_values) for n in range(n_rows, 1, -1)] + [
        (1, day, "우유", *first_values)
    ] * 2
    invalid_rows = [
        (0, None, "우유", *later_values),
        (-1, day, None, *later_values),
        (-2, day, " ", *later_values),
    ]
    save(
        tmp_path,
        DAILY_LISTING,
        [*same_key_rows, *invalid_rows, (-3, day, "우유 ", *later_values)],
    )
    result_df = QUERIES["plain_listing_rows"](spark, str(tmp_path))
    assert ("Join" in get_query_plan(result_df)) == is_salted
    assert collect_sorted_rows(result_df) == [
        (-3, day, "우유 ", *later_values),
        *(
            (n, day, "우유", "", "1,000", "", "", "", "")
            for n in [1, *range(1, n_rows + 1)]
        ),
    ]


def test_search_predicates_are_pushed_down_to_scan(plan_for):
    (scan,) = find_plan_nodes(plan_for("product_search"), "Scan")
    assert "LessThanOrEqual(price,700000)" in scan
    assert scan.count("EqualTo(") == 12


def test_scans_push_down_filters_and_prune_columns(plan_for):
    (scan,) = find_plan_nodes(plan_for("listing_day_comparison"), "Scan")
    assert "In(list_date, [2024-03-13,2024-03-14])" in scan
    assert "sale_price" not in scan
    assert "body" not in plan_for("scenario_urls")


def test_supports_date_partitioned_inputs(spark, odd_tables, tmp_path):
    for table in (DAILY_LISTING, OPTION_SCREENS):
        df = table.load(spark, odd_tables).coalesce(1)
        df.write.parquet(table.path(str(tmp_path)), partitionBy="list_date")
    for name in ("option_expansion", "stream_pending_lookups"):
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path)), load_statement(name), odd_tables
        )
    comparison_plan = get_query_plan(
        QUERIES["listing_day_comparison"](spark, str(tmp_path))
    )
    assert "PartitionFilters: [list_date" in comparison_plan


def test_large_panel_is_parsed_without_truncation(spark, tmp_path):
    options_xml = "".join(
        f'<node text="맛 {n}"/><node text="{n}원"/>' for n in range(1, 50_001)
    )
    panel_row = (
        1,
        datetime(2024, 3, 14),
        "사탕 옵션",
        date(2024, 3, 14),
        "buy",
        f"<all>{options_xml}</all>",
    )
    save(tmp_path, OPTION_SCREENS, [panel_row])
    actual = collect_sorted_rows(
        QUERIES["option_prices"](spark, str(tmp_path)), "option_no", "option_price"
    )
    assert actual == [(n, str(n)) for n in range(1, 50_001)]


def test_first_page_limit_is_applied_before_shuffle(plan_for):
    limit_nodes = find_plan_nodes(
        plan_for("scenario_expected_titles"), "WindowGroupLimit"
    )
    assert any("20, Partial" in node for node in limit_nodes)


def test_price_used_in_predicate_is_parsed_once(plan_for):
    assert plan_for("listing_daily_prices").count("regexp_extract_all") == 1
