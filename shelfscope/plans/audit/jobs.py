"""The job that audits the watchlist and writes verified prices back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators.grids import CELL_SCHEMA, patch_cells
from shelfscope.plans.audit.offers import get_latest_offers, find_invalid_paths
from shelfscope.plans.audit.verdicts import (
    AUDIT_COLUMNS,
    audit_prices,
    build_verified_price_writes,
)
from shelfscope.plans.audit.watchlist import (
    FIRST_ROW,
    WATCHLIST_KEY,
    resolve_review_answers,
    parse_watchlist,
)
from shelfscope.session import materialize, run_concurrently
from shelfscope.sources.outputs import VersionedTable, publish
from shelfscope.sources.tables import (
    OFFER_PAGES,
    REVIEW_ANSWERS,
    SELLER_RULES,
    SHEET_ROWS,
)

_REJECT_SCHEMA = (
    "book_id bigint, row_no bigint, url string, status string, reason string"
)


def audit_watchlist(
    spark: SparkSession,
    sheets_path: str,
    pages_path: str,
    rules_path: str,
    answers_path: str,
    output_path: str,
    start_row: int = FIRST_ROW,
) -> DataFrame:
    """Audit the watchlist starting at ``start_row`` and return a verdict for each audited row.

    Writes four tables under ``output_path``: ``rejected_rows`` (rows that could not be audited),
    ``invalid_rules`` (unparseable rule paths), ``verified_cells`` (cell updates) and ``sheets``
    (workbooks with the updates applied). Results from a previous run are retained only for rows
    before ``start_row`` that still exist in the sheet.
    """
    sheets = SHEET_ROWS.read(spark, sheets_path)
    watchlist = parse_watchlist(sheets, start_row)
    rules = SELLER_RULES.read(spark, rules_path)
    latest_offers = get_latest_offers(OFFER_PAGES.read(spark, pages_path), rules)
    review_outcomes = resolve_review_answers(REVIEW_ANSWERS.read(spark, answers_path))
    audit = materialize(audit_prices(watchlist, latest_offers, review_outcomes))

    def merge_and_publish(table_name: str, schema: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{output_path}/{table_name}", schema)
        if start_row > FIRST_ROW:
            skipped_rows = parse_watchlist(sheets).filter(col("row_no") < start_row)
            df = df.unionByName(
                table.read().join(skipped_rows, list(WATCHLIST_KEY), "left_semi")
            )
        return table.read(table.publish(df))

    def write_sheets() -> None:
        cells = merge_and_publish(
            "verified_cells", CELL_SCHEMA, build_verified_price_writes(audit)
        )
        publish(patch_cells(sheets, cells).drop("n_written"), f"{output_path}/sheets")

    rejected = audit.filter(col("status").isin("rejected", "unsupported"))
    rejected = rejected.select(*WATCHLIST_KEY, "url", "status", "reason")
    run_concurrently(
        spark,
        write_sheets,
        lambda: merge_and_publish("rejected_rows", _REJECT_SCHEMA, rejected),
        lambda: publish(find_invalid_paths(rules), f"{output_path}/invalid_rules"),
    )
    return audit.select(*AUDIT_COLUMNS)
