"""Product finder queries over a folder of input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.search import jobs, matching, pages, reconciliation, scenarios
from shelfscope.session import materialize, new_scratch_folder
from shelfscope.sources.tables import (
    RESULT_PAGES,
    SEARCH_CODES,
    SEARCH_PRODUCTS,
    SHEET_ROWS,
)

# Default search: a portable 15-inch laptop for office work.
DEFAULT_PRICE_LIMIT = 700000.0
DEFAULT_CODES = {
    **dict.fromkeys(SEARCH_CODES, 0),
    "works_outside": 1,
    "weight_limit": 2,
    "screen_preference": 1,
    "min_screen_size": 15,
}


def product_search(
    spark: SparkSession,
    data_dir: str,
    price_limit: float = DEFAULT_PRICE_LIMIT,
    codes: Mapping[str, int] = DEFAULT_CODES,
) -> DataFrame:
    """Return all products that the finder should offer for the given search parameters."""
    return jobs.search_products(
        spark, SEARCH_PRODUCTS.path(data_dir), price_limit, codes
    )


def scenario_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each browser's search scenarios from the test sheets, with their validation status."""
    return scenarios.read_scenarios(SHEET_ROWS.load(spark, data_dir))


def scenario_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result page URLs to capture, flagging those already captured."""
    valid_scenarios = scenarios.filter_valid_scenarios(scenario_load(spark, data_dir))
    return scenarios.build_capture_list(
        valid_scenarios, RESULT_PAGES.load(spark, data_dir)
    )


def scenario_expected_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's expected first page from the product table."""
    products = SEARCH_PRODUCTS.load(spark, data_dir)
    return matching.build_expected_results(_load_searches(spark, data_dir), products)


def scenario_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products the scenarios would show on a page and which they never test."""
    products = SEARCH_PRODUCTS.load(spark, data_dir)
    return matching.compute_product_coverage(_load_searches(spark, data_dir), products)


def result_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles on each captured result page, with their display positions."""
    return pages.explode_ranked_titles(_load_results(spark, data_dir))


def cross_browser_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results that each pair of browsers shows for the same scenario."""
    return pages.compute_browser_agreement(_load_results(spark, data_dir))


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reconciliation, including write-back, and return a verdict per scenario and browser."""
    paths = (
        table.path(data_dir) for table in (SHEET_ROWS, SEARCH_PRODUCTS, RESULT_PAGES)
    )
    return jobs.reconcile_results(
        spark, *paths, new_scratch_folder(spark, "reconciliation")
    )


def verdict_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per sheet row across browsers, as cell writes for live spreadsheets."""
    return reconciliation.build_verdict_writes(
        reconciliation.with_verdicts(_load_title_comparison(spark, data_dir))
    )


def result_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page position with a differing, missing or extra title."""
    differences = reconciliation.explode_differences(
        _load_title_comparison(spark, data_dir)
    )
    return differences.select(*reconciliation.DIFFERENCE_COLUMNS)


def result_fault_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cause of each incorrect title on a result page."""
    products = SEARCH_PRODUCTS.load(spark, data_dir)
    return reconciliation.diagnose_mismatches(
        _load_title_comparison(spark, data_dir), products
    )


def product_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price with the out-of-fold prediction for its search codes."""
    output_path = new_scratch_folder(spark, "price-model")
    return jobs.train_price_model(spark, SEARCH_PRODUCTS.path(data_dir), output_path)


def _load_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.prepare_searches(
        scenarios.filter_valid_scenarios(materialize(scenario_load(spark, data_dir)))
    )


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.read_results(RESULT_PAGES.load(spark, data_dir))


def _load_title_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    products = SEARCH_PRODUCTS.load(spark, data_dir)
    return reconciliation.join_expected_and_actual(
        _load_searches(spark, data_dir), products, _load_results(spark, data_dir)
    )
