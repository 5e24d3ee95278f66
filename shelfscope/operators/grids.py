"""Operators for spreadsheet exports stored as ``(book_id, tab, row_no, cells)`` rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    map_from_entries,
    nullifzero,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfscope.functions.cells import cell, column_number
from shelfscope.functions.text import empty_if_null
from shelfscope.operators.keyed import latest_per_key
from shelfscope.operators.skew import skew_join

ROW_KEY = ("book_id", "tab", "row_no")
CELL_KEY = (*ROW_KEY, "col_no")
CELL_SCHEMA = "book_id bigint, tab string, row_no bigint, col_no int, cell_value string"


def select_columns_by_position(
    sheets: DataFrame, tab: str, columns: Mapping[str, str], start_row: int
) -> DataFrame:
    """Select a tab's rows starting at ``start_row``; ``columns`` maps names to column letters."""
    rows = sheets.filter((col("tab") == tab) & (col("row_no") >= start_row))
    return rows.select(
        "book_id",
        "row_no",
        *(cell(letters).alias(name) for name, letters in columns.items()),
    )


def select_columns_by_header(
    sheets: DataFrame,
    tab: str,
    headers: Mapping[str, str],
    header_row: int,
    span: tuple[str, str],
) -> DataFrame:
    """Select a tab's rows below ``header_row``; ``headers`` maps output names to header labels.

    Headers are resolved per workbook, within the column range ``span``. Duplicate headers resolve
    to the leftmost column, and a missing header yields empty strings.
    """
    first, last = map(column_number, span)
    rows = sheets.filter(col("tab") == tab)
    header_cells = F.slice("cells", first, last - first + 1)
    positions = (
        (nullifzero(array_position(header_cells, label)) + (first - 1))
        .cast("int")
        .alias(name)
        for name, label in headers.items()
    )
    layouts = rows.filter(col("row_no") == header_row).select(
        "book_id", struct(*positions).alias("place")
    )
    joined = skew_join(
        rows.filter(col("row_no") > header_row), layouts, ["book_id"], ["row_no"]
    )
    return joined.select(
        "book_id", "row_no", *(cell(col("place")[name]).alias(name) for name in headers)
    )


def build_column_writes(
    df: DataFrame, tab: str, column_letters: str, value: Column
) -> DataFrame:
    """Build one cell write per ``(book_id, row_no)`` in ``df``, as input for ``patch_cells``."""
    return df.select(
        "book_id",
        lit(tab).alias("tab"),
        "row_no",
        lit(column_number(column_letters)).alias("col_no"),
        value.alias("cell_value"),
    )


def get_latest_writes(write_log: DataFrame) -> DataFrame:
    """Return the latest write for each cell, ignoring row or column numbers below 1."""
    valid = write_log.filter((col("row_no") >= 1) & (col("col_no") >= 1))
    order_by = ["written_at", "write_id"]
    latest = latest_per_key(
        valid.select(*CELL_KEY, "cell_value", *order_by), CELL_KEY, order_by
    )
    return latest.drop(*order_by)


def patch_cells(sheets: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply ``writes`` (at most one per cell) and add the per-row write count as ``n_written``.

    Writing past the end of a row pads it with empty strings, writing to a missing row inserts it,
    and writing null sets the cell to an empty string. Other cells are unchanged, including nulls.
    """
    entries = collect_list(struct("col_no", empty_if_null(col("cell_value"))))
    patches = writes.groupBy(*ROW_KEY).agg(
        map_from_entries(entries).alias("patch"),
        F.max("col_no").alias("reach"),
        count("*").alias("n_written"),
    )
    old_cells = coalesce("cells", array().cast("array<string>"))
    padded = concat(old_cells, array_repeat(lit(""), col("reach") - size(old_cells)))
    patched = transform(padded, lambda value, i: coalesce(col("patch")[i + 1], value))
    joined = sheets.select(*ROW_KEY, "cells").join(patches, list(ROW_KEY), "full")
    return joined.select(
        *ROW_KEY,
        when(col("patch").isNull(), col("cells")).otherwise(patched).alias("cells"),
        zeroifnull("n_written").alias("n_written"),
    )
