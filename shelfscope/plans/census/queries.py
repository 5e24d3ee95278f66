"""App test and card census queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.census import jobs, sessions, sightings, steps, titles
from shelfscope.session import materialize, new_scratch_folder
from shelfscope.sources.tables import CARD_SCREENS, CELL_WRITES, DAILY_LISTING


def card_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product cards on each captured screen, parsed into title, price and badge."""
    return sightings.deduplicate_sightings(_load_cards(spark, data_dir))


def census_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's collected card count with the total declared by the app."""
    return sessions.coverage(_load_cards(spark, data_dir))


def card_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the census job, write its report and return each session's collected cards."""
    output_path = new_scratch_folder(spark, "card-census")
    return jobs.take_census(spark, CARD_SCREENS.path(data_dir), output_path)


def census_badge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up collected card counts and badge share by category, department and overall."""
    cards = materialize(_load_cards(spark, data_dir))
    coverage = materialize(sessions.coverage(cards))
    return sessions.rollup_badge_counts(sessions.get_collected_cards(cards, coverage))


def census_assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's assortment changes between consecutive complete sessions."""
    cards = materialize(_load_cards(spark, data_dir))
    return sessions.detect_assortment_changes(cards, sessions.coverage(cards))


def app_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test report and return each run's step results and overall pass flag."""
    output_path = new_scratch_folder(spark, "app-test-report")
    return jobs.report_test_runs(spark, CELL_WRITES.path(data_dir), output_path)


def app_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily step funnel, showing where test runs drop off."""
    return steps.build_step_funnel(
        steps.get_latest_run_results(CELL_WRITES.load(spark, data_dir))
    )


def silent_collection_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that reported a successful collection but have no complete session."""
    runs = steps.get_latest_run_results(CELL_WRITES.load(spark, data_dir))
    return steps.find_false_successes(runs, census_coverage(spark, data_dir))


def app_listing_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's app price with its listing price for the same day."""
    return titles.check_app_prices(
        _load_cards(spark, data_dir), DAILY_LISTING.load(spark, data_dir)
    )


def app_title_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match reworded or corrupted card titles to product names in the listing."""
    return titles.suggest_names(
        _load_cards(spark, data_dir), DAILY_LISTING.load(spark, data_dir)
    )


def card_department_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the department model and return each title's observed and predicted department."""
    output_path = new_scratch_folder(spark, "department-model")
    return jobs.train_department_model(spark, CARD_SCREENS.path(data_dir), output_path)


def _load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.read_cards(CARD_SCREENS.load(spark, data_dir))
