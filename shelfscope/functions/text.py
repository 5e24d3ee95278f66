"""Column expressions for cleaning and matching text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    replace,
    trim,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_controls(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends, keeping full-width and non-breaking spaces."""
    return btrim(text, lit(_CONTROLS_AND_SPACE))


def collapse_space(text: Column) -> Column:
    """Collapse each whitespace run to a single space and trim both ends, as a browser does."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def empty_if_null(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def has_text(text: Column) -> Column:
    """Return false if ``text`` is null, empty or only whitespace, and true otherwise."""
    return text.isNotNull() & text.rlike(NON_SPACE)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches; unlike with ``$``, a trailing newline must match too."""
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``phrases`` as a case-sensitive literal substring."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases), lit(False))


def remove_phrases(text: Column, phrases: Iterable[str]) -> Column:
    """Remove the literal ``phrases`` from ``text`` in order, with one pass per phrase."""
    return reduce(lambda acc, phrase: replace(acc, lit(phrase)), phrases, text)
