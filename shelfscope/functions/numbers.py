"""Column expressions for parsing and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substr,
    substring_index,
    transform,
    when,
)

from shelfscope.functions.text import is_full_match, null_if_empty

_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def extract_integer(text: Column, pattern: str) -> Column:
    """Extract the first capture group as an integer; null unless ``text`` fully matches."""
    return get(regexp_extract_all(text, lit(rf"\A(?:{pattern})\z")), 0).cast("bigint")


def parse_integer(text: Column, max_digits: int = 15) -> Column:
    """Parse ``text`` as an integer; null unless it consists of 1 to ``max_digits`` ASCII digits."""
    return extract_integer(text, f"([0-9]{{1,{max_digits}}})")


def finite_decimal(text: Column) -> Column:
    """Parse ``text`` as a double; null unless it is a finite decimal number.

    Stricter than a cast, which also accepts ``nan``, ``inf`` and ``12d``.
    """
    number = when(is_full_match(text, _DECIMAL), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, without scientific notation.

    A cast would format 15000000 as ``1.5E7``; this returns ``15000000.0``.
    """
    is_integral = (F.abs(number) < 1e15) & (number == rint(number))
    return when(is_integral, format_string("%.1f", number)).otherwise(
        transform(
            array(_format_shortest_scientific(number)), _expand_scientific_notation
        )[0]
    )


def _format_shortest_scientific(number: Column) -> Column:
    """Format with the first of 15, 16 or 17 significant digits that round-trips; 17 always does."""
    candidates = [format_string(f"%.{digits - 1}e", number) for digits in (15, 16, 17)]
    return coalesce(
        *(when(text.try_cast("double") == number, text) for text in candidates)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    sign = regexp_extract(scientific, "^-?", 0)
    digits = regexp_replace(scientific, r"[-.]|0*e.*", "")
    point_pos = substring_index(scientific, "e", -1).cast("int") + 1
    whole = rpad(digits, point_pos, "0")
    fraction = concat(repeat(lit("0"), -point_pos), substr(digits, length(whole) + 1))
    whole, fraction = (
        coalesce(null_if_empty(part), lit("0")) for part in (whole, fraction)
    )
    return concat(sign, whole, lit("."), fraction)
