"""App screen and option queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import DEFAULT_AS_OF
from shelfscope.plans.listings.names import PRODUCT_DAY_KEY, build_lookup_worklist
from shelfscope.plans.options import jobs, panels, screens, variants
from shelfscope.session import new_scratch_folder
from shelfscope.sources.tables import DAILY_LISTING, OPTION_SCREENS, SHEET_ROWS


def screen_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dump by screen type and flag whether it can be parsed."""
    return screens.classify_screens(OPTION_SCREENS.load(spark, data_dir))


def screen_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each screen's visible texts in order, flagging those that contain a price."""
    return screens.extract_visible_texts(OPTION_SCREENS.load(spark, data_dir))


def screen_buttons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tap coordinates of the add and restock alert buttons on each screen."""
    return screens.extract_buttons(OPTION_SCREENS.load(spark, data_dir))


def search_screen_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the texts in the results area of each search screen, excluding UI controls."""
    return screens.extract_result_tokens(OPTION_SCREENS.load(spark, data_dir))


def product_button_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each searched product to its search result and button."""
    return screens.match_buttons(OPTION_SCREENS.load(spark, data_dir))


def option_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and raw price text of every option on every panel."""
    return panels.label_option_pairs(_load_panels(spark, data_dir))


def option_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices, discount and sold-out flag of every option on every panel."""
    priced = panels.explode_priced_options(
        _load_panels(spark, data_dir).dropDuplicates(["capture_id"])
    )
    return priced.select(
        "capture_id", "option_no", *PRODUCT_DAY_KEY, *panels.PRICED_COLUMNS
    )


def option_pair_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the options that ``option_pairs`` misses on panels misaligned by an extra text."""
    return panels.find_missed_pairs(_load_panels(spark, data_dir))


def option_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each variant's stockout and restock history."""
    return variants.summarize_stockouts(OPTION_SCREENS.load(spark, data_dir))


def option_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed price with the price range of the product's variants."""
    listing = DAILY_LISTING.load(spark, data_dir)
    return variants.compute_price_spread(listing, OPTION_SCREENS.load(spark, data_dir))


def option_expansion(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run one day's expansion and return the rows appended to the option table."""
    return jobs.expand_day(
        spark, *_get_job_paths(spark, data_dir, "option-expansion"), as_of
    )


def option_payload_outbox(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Serialize one day's expanded rows as JSON request bodies for the backend, in batches of 50."""
    return jobs.rebuild_outbox(
        spark, *_get_job_paths(spark, data_dir, "option-outbox"), as_of
    )


def option_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an option table from the full history and report each day's completeness."""
    return jobs.backfill_options(
        spark, *_get_job_paths(spark, data_dir, "option-backfill")
    )


def listing_sheet_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the listing sheets of all workbooks and return each row's expansion results."""
    job_paths = _get_job_paths(spark, data_dir, "sheet-expansion")
    return jobs.expand_listing_sheets(spark, SHEET_ROWS.path(data_dir), *job_paths)


def variant_pattern_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each name pattern's lookup hit rate and the number of rows that need no lookup."""
    worklist = build_lookup_worklist(DAILY_LISTING.load(spark, data_dir))
    return variants.compute_pattern_hit_counts(
        worklist, OPTION_SCREENS.load(spark, data_dir)
    )


def variant_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out probability that each looked-up product name has variants."""
    output_path = new_scratch_folder(spark, "variant-model")
    return jobs.train_variant_model(spark, OPTION_SCREENS.path(data_dir), output_path)


def _load_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.read_panels(OPTION_SCREENS.load(spark, data_dir))


def _get_job_paths(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[str, str, str]:
    return (
        DAILY_LISTING.path(data_dir),
        OPTION_SCREENS.path(data_dir),
        new_scratch_folder(spark, label),
    )
