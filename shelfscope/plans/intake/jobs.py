"""Jobs that load, patch and validate raw inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators.grids import get_latest_writes, patch_cells
from shelfscope.plans.intake import profile_check, quarantine, sheets
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.session import materialize
from shelfscope.sources import tables
from shelfscope.sources.captures import read_capture_files
from shelfscope.sources.outputs import DailyTable, publish


def ingest_captures(
    spark: SparkSession, folder: str, output_path: str, extension: str = "html"
) -> DataFrame:
    """Load a folder of saved pages or dumps into ``captures`` under ``output_path``.

    Compaction lets downstream jobs scan a few large files, not one per capture. Returns the table.
    """
    captures = read_capture_files(spark, folder, extension).hint("rebalance")
    return publish(captures, f"{output_path}/captures")


def import_listing_sheets(
    spark: SparkSession, sheets_path: str, output_path: str
) -> DataFrame:
    """Append the valid rows of exported listing sheets to ``listing`` under ``output_path``.

    Invalid rows are written to ``rejected_rows``. Returns all rows with their status.
    """
    rows = materialize(
        sheets.parse_listing_rows(tables.SHEET_ROWS.read(spark, sheets_path))
    )
    is_valid = col("status") == "ok"
    publish(
        rows.filter(~is_valid).withColumnRenamed("status", "reason"),
        f"{output_path}/rejected_rows",
    )
    DailyTable(spark, f"{output_path}/listing", sheets.IMPORTED_SCHEMA).append(
        rows.filter(is_valid)
    )
    return rows


def apply_cell_writes(
    spark: SparkSession, sheets_path: str, writes_path: str, output_path: str
) -> DataFrame:
    """Apply a log of cell writes and publish a new version of ``sheets`` under ``output_path``."""
    writes = get_latest_writes(tables.CELL_WRITES.read(spark, writes_path))
    patched = patch_cells(tables.SHEET_ROWS.read(spark, sheets_path), writes)
    return publish(patched, f"{output_path}/sheets")


def quarantine_inputs(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Validate the input tables, write invalid records to ``rejects`` and return status counts."""
    inputs = (
        tables.LISTING_PAGES,
        tables.OFFER_PAGES,
        tables.SELLER_RULES,
        tables.OPTION_SCREENS,
        tables.CARD_SCREENS,
        tables.SHEET_ROWS,
    )
    status_counts = quarantine.validate_inputs(
        *(table.load(spark, data_dir) for table in inputs), profile
    )
    status_counts = materialize(status_counts)
    publish(quarantine.rejects(status_counts), f"{output_path}/rejects")
    return quarantine.summarize_status_counts(status_counts)


def check_site_profile(
    spark: SparkSession,
    candidates: Mapping[str, Sequence[str]],
    listing_pages_path: str,
    result_pages_path: str,
    option_screens_path: str,
    card_screens_path: str,
    output_path: str,
) -> DataFrame:
    """Evaluate selectors and app keywords on all captures and save the valid ones as a profile.

    ``candidates`` maps ``SiteProfile`` settings to their candidate entries. Writes ``report`` (the
    returned results) and ``profile`` (the input for ``load_profile`` and the ``--profile`` job
    option) under ``output_path``.
    """
    paths = {
        tables.LISTING_PAGES: listing_pages_path,
        tables.RESULT_PAGES: result_pages_path,
        tables.OPTION_SCREENS: option_screens_path,
        tables.CARD_SCREENS: card_screens_path,
    }
    captures = {table.name: table.read(spark, path) for table, path in paths.items()}
    report = publish(
        profile_check.evaluate_candidates(candidates, captures), f"{output_path}/report"
    )
    publish(
        profile_check.select_valid_entries(candidates, report),
        f"{output_path}/profile",
        "json",
    )
    return report
