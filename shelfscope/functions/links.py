"""Column expressions for URLs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    lit,
    split,
    substring_index,
    when,
)

from shelfscope.functions.text import empty_if_null

NO_LINK = "N/A"


def image_url(lazy_link: Column, link: Column) -> Column:
    """Return an image's HTTPS URL without the query string (resize parameters).

    The lazy-load URL takes precedence, because ``src`` is only a placeholder when it is set.
    Returns ``N/A`` if the image has no URL, and null for a relative URL, which cannot be resolved.
    """
    raw_url = when(lazy_link != "", lazy_link).otherwise(empty_if_null(link))
    host_and_path = substring_index(get(split(raw_url, "//"), 1), "?", 1)
    return when(raw_url == "", NO_LINK).otherwise(
        concat(lit("https://"), host_and_path)
    )


def add_query_parameters(base_url: str, parameters: Mapping[str, Column]) -> Column:
    """Append ``parameters`` to the query string of ``base_url``. Values must be URL-safe."""
    query = format_string(
        "&".join(f"{name}=%s" for name in parameters), *parameters.values()
    )
    return concat(lit(base_url + ("&" if "?" in base_url else "?")), query)
