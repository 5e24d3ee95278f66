"""Parse listing rows from spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from shelfscope.functions.cells import iso_date
from shelfscope.operators.grids import select_columns_by_header
from shelfscope.operators.ordered import OrderedGroups
from shelfscope.sources.tables import LISTING_HEADERS, LISTING_ROW_SCHEMA

# The layout of the listing tab.
LISTING_TAB = "listing"
HEADER_ROW = 4
COLUMN_SPAN = ("C", "J")

IMPORTED_SCHEMA = f"book_id bigint, row_no bigint, {LISTING_ROW_SCHEMA}"


def parse_listing_rows(sheets: DataFrame) -> DataFrame:
    """Parse listing tabs into typed rows with a ``status`` of ``empty``, ``bad_date`` or ``ok``."""
    raw_rows = select_columns_by_header(
        sheets, LISTING_TAB, LISTING_HEADERS, HEADER_ROW, COLUMN_SPAN
    )
    parsed_date = iso_date(col("list_date"))
    status = (
        when(greatest(*LISTING_HEADERS) == "", "empty")
        .when(parsed_date.isNull(), "bad_date")
        .otherwise("ok")
    )
    return raw_rows.withColumns({"list_date": parsed_date, "status": status})


def assign_row_numbers(last_row_no: int, rows: DataFrame) -> DataFrame:
    """Number rows across workbooks after ``last_row_no``; keep the old number as ``sheet_row``."""
    rows = rows.withColumnRenamed("row_no", "sheet_row").withColumn(
        "after", lit(last_row_no)
    )
    numbered = OrderedGroups(rows, ["after"], ["book_id", "sheet_row"]).with_row_number(
        "row_no"
    )
    return numbered.withColumn("row_no", col("after") + col("row_no")).drop("after")
