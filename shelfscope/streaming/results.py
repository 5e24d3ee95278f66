"""Validate a stream of product finder result pages against the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.skew import skew_join
from shelfscope.plans.search import matching, pages, reconciliation, scenarios
from shelfscope.plans.search.scenarios import SCENARIO_KEY
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.session import materialize
from shelfscope.sources.outputs import VersionedTable
from shelfscope.sources.tables import RESULT_PAGES, SEARCH_PRODUCTS, SHEET_ROWS
from shelfscope.streaming.runner import run_stream


def verdict_log(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the log of verdicts written by each batch of ``follow_result_pages``."""
    schema = (
        "capture_id bigint, book_id bigint, row_no bigint, platform string, n_mismatch bigint, "
        "verdict string, strict_verdict string"
    )
    return VersionedTable(spark, f"{output_path}/verdicts", schema)


def follow_result_pages(
    spark: SparkSession,
    pages_path: str,
    sheets_path: str,
    products_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Append one verdict per captured page of a valid scenario to ``verdicts`` and return the log.

    The expected titles are computed once at startup and reused across batches.
    """
    scenario_df = materialize(
        scenarios.read_scenarios(SHEET_ROWS.read(spark, sheets_path))
    )
    expected = reconciliation.with_expected_titles(
        matching.prepare_searches(scenarios.filter_valid_scenarios(scenario_df)),
        SEARCH_PRODUCTS.read(spark, products_path),
    )
    expected = materialize(expected.select(*SCENARIO_KEY, "expected_titles"))
    log = verdict_log(spark, output_path)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        joined = skew_join(
            batch_df, expected, SCENARIO_KEY, spread_by=["capture_id"], how="inner"
        )
        verdicts = reconciliation.with_verdicts(joined)
        columns = [
            "capture_id",
            *SCENARIO_KEY,
            "n_mismatch",
            "verdict",
            "strict_verdict",
        ]
        log.publish_batch(verdicts.select(*columns), batch_no)

    results = pages.read_results(
        RESULT_PAGES.stream(spark, pages_path, files_per_batch), profile
    )
    results = results.select("capture_id", *SCENARIO_KEY, "titles")
    run_stream(
        results.dropDuplicates(["capture_id"]), write_batch, output_path, poll_seconds
    )
    return log.read_all().drop("version")
