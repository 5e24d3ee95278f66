"""Parse the watchlist sheet and resolve the answers from manual price reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from shelfscope.functions.numbers import finite_decimal, parse_integer
from shelfscope.functions.text import strip
from shelfscope.operators.grids import select_columns_by_position

WATCHLIST_KEY = ("book_id", "row_no")

# The layout of the watchlist tab.
TAB = "watchlist"
FIRST_ROW = 2
COLUMNS = {"title": "C", "recorded_price": "F", "url": "G"}
VERIFIED_PRICE_COLUMN = "I"


def parse_watchlist(sheets: DataFrame, start_row: int = FIRST_ROW) -> DataFrame:
    """Parse watchlist rows from ``start_row`` onward and add a ``status``: no_url, bad_price or ok."""
    if start_row < FIRST_ROW:
        raise ValueError(
            f"the watchlist starts at row {FIRST_ROW}, not at row {start_row}"
        )
    rows = select_columns_by_position(sheets, TAB, COLUMNS, start_row)
    rows = rows.withColumn(
        "recorded_price", parse_integer(strip(col("recorded_price")))
    )
    status = (
        when(col("url") == "", "no_url")
        .when(col("recorded_price").isNull(), "bad_price")
        .otherwise("ok")
    )
    return rows.withColumn("status", status)


def filter_auditable_rows(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist rows that have both a URL and a recorded price."""
    return watchlist.filter(col("status") == "ok").drop("status")


def resolve_review_answers(answers: DataFrame) -> DataFrame:
    """Return the ``outcome`` of the first valid answer for each watchlist row.

    A number means ``corrected`` to that ``price``, and an empty string means ``blanked``. Any
    other answer is invalid, and a row with no valid answer stays in ``review``.
    """
    attempts = answers.distinct().withColumn(
        "price", finite_decimal(strip(col("answer")))
    )
    valid_attempt = when(
        col("price").isNotNull() | (col("answer") == ""), col("attempt")
    )
    rows = attempts.groupBy(*WATCHLIST_KEY).agg(
        min_by("price", valid_attempt).alias("price"),
        F.min(valid_attempt).alias("attempt"),
        min_by("answered_at", valid_attempt).alias("answered_at"),
        count("*").alias("n_attempts"),
    )
    outcome = (
        when(col("attempt").isNull(), "review")
        .when(col("price").isNull(), "blanked")
        .otherwise("corrected")
    )
    return rows.select(
        *WATCHLIST_KEY,
        outcome.alias("outcome"),
        "price",
        "attempt",
        "answered_at",
        "n_attempts",
    )
