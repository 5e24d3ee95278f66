"""Extract the host and path from a URL, either as written or with browser-style normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    concat,
    element_at,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    translate,
    trim,
    url_decode,
    when,
)

from shelfscope.functions.text import empty_if_null

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def lowercase_host(host: Column) -> Column:
    """Lowercase only the ASCII letters in ``host``."""
    return translate(host, ascii_uppercase, ascii_lowercase)


def written_parts(url: Column) -> dict[str, Column]:
    """Extract the ``host`` after the first ``://`` and the ``path`` up to a ``?`` or ``#``.

    The host is ASCII-lowercased. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(empty_if_null(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {"host": lowercase_host(host), "path": path}


def canonical_parts(url: Column) -> dict[str, Column]:
    """Extract the same parts as ``written_parts``, normalized so that equivalent URLs match.

    Removes tabs, line breaks and surrounding spaces, converts backslashes to slashes, and
    percent-decodes once, except for encoded slashes. User info, the port and redundant dots are
    stripped from the host. The path starts with a slash and has no ``.``, ``..`` or empty segments.
    Punycode and numeric hosts are not converted.
    """
    raw_parts = written_parts(trim(translate(url, "\\\t\r\n", "/")))
    hostname = _percent_decode(
        regexp_replace(raw_parts["host"], r"(?s)^.*@|:[0-9]*\z", "")
    )
    return {
        "host": array_join(
            array_remove(split(lowercase_host(hostname), r"\."), ""), "."
        ),
        "path": _resolve_dot_segments(split(_percent_decode(raw_parts["path"]), "/")),
    }


def _percent_decode(part: Column) -> Column:
    """Percent-decode a URL part, preserving encoded slashes.

    ``url_decode`` expects form encoding, so plus signs and stray percent signs are escaped first.
    """
    part = regexp_replace(part, "%(?![0-9A-Fa-f]{2})|%(?=2[Ff])", "%25")
    return url_decode(replace(part, lit("+"), lit("%2B")))


def _resolve_dot_segments(segments: Column) -> Column:
    """Build a normalized path from right to left, skipping one parent segment for each ``..``."""

    def make_state(skips: Column, path: Column) -> Column:
        return struct(skips.alias("skips"), path.alias("path"))

    def merge(acc: Column, segment: Column) -> Column:
        skips, path = acc["skips"], acc["path"]
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", make_state(skips + 1, path))
            .when(skips > 0, make_state(skips - 1, path))
            .otherwise(make_state(skips, concat(lit("/"), segment, path)))
        )

    trailing_slash = when(element_at(segments, -1).isin("", ".", ".."), "/").otherwise(
        ""
    )
    return aggregate(reverse(segments), make_state(lit(0), trailing_slash), merge)[
        "path"
    ]
