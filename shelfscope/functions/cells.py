"""Column expressions for exported spreadsheet rows, whose ``cells`` array starts at column A."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import get, when

from shelfscope.functions.text import is_full_match, empty_if_null


def column_number(letters: str) -> int:
    """Convert spreadsheet column letters to a 1-based index: A is 1, Z is 26, AA is 27."""
    if not (letters.isascii() and letters.isalpha()):
        raise ValueError(f"not a column name: {letters!r}")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters.upper(), 0)


def cell(column: str | int | Column) -> Column:
    """Return a cell by column letters or 1-based index; empty if null or out of range."""
    position = column_number(column) if isinstance(column, str) else column
    return empty_if_null(get("cells", position - 1))


def iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict YYYY-MM-DD date, returning null if it is invalid."""
    is_iso_format = is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_iso_format, text.try_cast("date"))


def format_flag(flag: Column, true_label: str, false_label: str) -> Column:
    """Map a boolean column to report labels, preserving nulls."""
    return when(flag, true_label).when(~flag, false_label)
