"""Intake queries over a folder of input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.intake import jobs
from shelfscope.session import new_scratch_folder
from shelfscope.sources.tables import (
    CARD_SCREENS,
    CELL_WRITES,
    LISTING_PAGES,
    OPTION_SCREENS,
    RESULT_PAGES,
    SHEET_ROWS,
)

# Default candidate entries to evaluate, including one malformed selector.
DEFAULT_CANDIDATES = {
    "card_selector": ["li.prod_item.prod_layer"],
    "price_selector": ["p.price_sect>span>a", "p..price"],
    "results_selector": ["#root>div>div>div:nth-child(2)>div"],
    "title_selector": ["div.card-body>div.card-price"],
    "delivery_label": ["DELIVERY", "배송 안내"],
    "badge": ["BADGE", "badge"],
}


def listing_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the listing tabs of all workbooks and return each row with its status."""
    output_path = new_scratch_folder(spark, "listing-import")
    return jobs.import_listing_sheets(spark, SHEET_ROWS.path(data_dir), output_path)


def sheet_cell_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks with all logged cell writes applied."""
    paths = SHEET_ROWS.path(data_dir), CELL_WRITES.path(data_dir)
    return jobs.apply_cell_writes(
        spark, *paths, new_scratch_folder(spark, "sheet-patch")
    )


def intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid input records and return record counts and shares by source and status."""
    return jobs.quarantine_inputs(
        spark, data_dir, new_scratch_folder(spark, "quarantine")
    )


def site_profile_check(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, Sequence[str]] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Report which selectors and app keywords match the captures, are unused or are invalid."""
    capture_tables = (LISTING_PAGES, RESULT_PAGES, OPTION_SCREENS, CARD_SCREENS)
    paths = (table.path(data_dir) for table in capture_tables)
    return jobs.check_site_profile(
        spark, candidates, *paths, new_scratch_folder(spark, "site-profile")
    )
