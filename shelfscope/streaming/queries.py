"""Run each streaming job over a folder of input tables and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.session import new_scratch_folder
from shelfscope.sources import tables
from shelfscope.streaming import catalog, census, options, prices, results


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after merging all listing pages, with each product's latest capture."""
    inputs = tables.LISTING_PAGES, tables.CATALOG_SNAPSHOT
    return catalog.follow_listing_pages(
        spark, *_get_job_paths(spark, data_dir, *inputs)
    )


def stream_first_seen_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cards emitted by the stream, deduplicated per session."""
    return census.follow_new_cards(
        spark, *_get_job_paths(spark, data_dir, tables.CARD_SCREENS)
    )


def stream_census_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrolling session's progress toward its declared total."""
    return census.follow_census_progress(
        spark, *_get_job_paths(spark, data_dir, tables.CARD_SCREENS)
    )


def stream_price_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist rows whose latest seller price differs from the recorded price."""
    inputs = tables.OFFER_PAGES, tables.SELLER_RULES, tables.SHEET_ROWS
    return prices.follow_offer_prices(spark, *_get_job_paths(spark, data_dir, *inputs))


def stream_option_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variants from the latest panel for each product and day."""
    return options.follow_option_panels(
        spark, *_get_job_paths(spark, data_dir, tables.OPTION_SCREENS)
    )


def stream_pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with a pending lookup and their attempt counts."""
    inputs = tables.DAILY_LISTING, tables.OPTION_SCREENS
    return options.follow_pending_lookups(
        spark, *_get_job_paths(spark, data_dir, *inputs)
    )


def stream_result_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for every result page captured for a valid scenario."""
    inputs = tables.RESULT_PAGES, tables.SHEET_ROWS, tables.SEARCH_PRODUCTS
    return results.follow_result_pages(spark, *_get_job_paths(spark, data_dir, *inputs))


def _get_job_paths(
    spark: SparkSession, data_dir: str, *inputs: tables.Table
) -> list[str]:
    return [
        *(table.path(data_dir) for table in inputs),
        new_scratch_folder(spark, "stream"),
    ]
