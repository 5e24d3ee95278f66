"""Jobs for product search, finder result reconciliation, and price model training.

The product table can be a Parquet path or a table in a SQL database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators.grids import patch_cells
from shelfscope.plans.search import (
    matching,
    pages,
    price_model,
    reconciliation,
    scenarios,
)
from shelfscope.plans.search.reconciliation import DIFFERENCE_COLUMNS, VERDICT_COLUMNS
from shelfscope.plans.search.scenarios import SCENARIO_KEY
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.session import materialize, run_concurrently
from shelfscope.sources.databases import SqlTable
from shelfscope.sources.outputs import VersionedTable, publish
from shelfscope.sources.tables import RESULT_PAGES, SEARCH_PRODUCTS, SHEET_ROWS


def search_products(
    spark: SparkSession,
    products_path: str | SqlTable,
    price_limit: float,
    codes: Mapping[str, int],
) -> DataFrame:
    """Search the stored product table by price limit and the twelve search codes."""
    return matching.search(_read_products(spark, products_path), price_limit, codes)


def reconcile_results(
    spark: SparkSession,
    sheets_path: str,
    products_path: str | SqlTable,
    pages_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Reconcile the latest result page for each scenario and browser, and return the verdicts.

    Writes three outputs under ``output_path``: ``rejected_scenarios`` (invalid scenario rows),
    ``mismatches`` (pairs of differing titles), and ``sheets`` (workbooks updated with verdicts).
    """
    sheets = SHEET_ROWS.read(spark, sheets_path)
    scenarios_df = materialize(scenarios.read_scenarios(sheets))
    comparison = reconciliation.join_expected_and_actual(
        matching.prepare_searches(scenarios.filter_valid_scenarios(scenarios_df)),
        _read_products(spark, products_path),
        pages.read_results(RESULT_PAGES.read(spark, pages_path), profile),
    )
    verdicts = materialize(reconciliation.with_verdicts(comparison))

    differences = reconciliation.explode_differences(verdicts).filter(
        col("kind") == "differs"
    )
    mismatches = differences.select(*DIFFERENCE_COLUMNS).drop("kind")
    updated_sheets = patch_cells(
        sheets, reconciliation.build_verdict_writes(verdicts)
    ).drop("n_written")
    run_concurrently(
        spark,
        lambda: publish(
            scenarios.rejected(scenarios_df), f"{output_path}/rejected_scenarios"
        ),
        lambda: publish(mismatches, f"{output_path}/mismatches"),
        lambda: publish(updated_sheets, f"{output_path}/sheets"),
    )
    return verdicts.select(*SCENARIO_KEY, "capture_id", *VERDICT_COLUMNS)


def train_price_model(
    spark: SparkSession, products_path: str | SqlTable, output_path: str
) -> DataFrame:
    """Train the price model and compare each price with its out-of-fold prediction.

    Writes two outputs under ``output_path``: ``model`` (a new version of the ``PipelineModel``
    used by ``price_model.with_expected_price``) and ``quality`` (held-out error metrics).
    """
    model, predictions = price_model.fit_and_cross_predict(
        _read_products(spark, products_path)
    )
    predictions = materialize(
        predictions.select("product_id", "price", "expected_price")
    )
    if model is not None:
        VersionedTable(spark, f"{output_path}/model").publish_files(model.save)
    publish(
        price_model.evaluate_held_out_predictions(predictions),
        f"{output_path}/quality",
        "json",
    )
    return predictions.withColumn("price_ratio", col("price") / col("expected_price"))


def _read_products(spark: SparkSession, source: str | SqlTable) -> DataFrame:
    if isinstance(source, SqlTable):
        return source.read(split_by="product_id")
    return SEARCH_PRODUCTS.read(spark, source)
