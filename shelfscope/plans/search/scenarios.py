"""Search scenarios: a price limit and twelve codes per spreadsheet row and browser."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    forall,
    get,
    lit,
    lower,
    map_from_arrays,
    size,
    transform,
    when,
)

from shelfscope.functions.cells import column_number
from shelfscope.functions.links import add_query_parameters
from shelfscope.functions.numbers import plain_decimal
from shelfscope.functions.text import is_full_match, empty_if_null, strip
from shelfscope.operators.projection import with_columns_no_inline
from shelfscope.sources.tables import SEARCH_CODES

SCENARIO_KEY = ("book_id", "row_no", "platform")
PARAMETERS = ("price_limit", *SEARCH_CODES)

# The sheet tab for each browser, and the cell where the first scenario's parameters start.
PLATFORM_TABS = {"chrome": "qa_chrome", "firefox": "qa_firefox", "edge": "qa_edge"}
FIRST_ROW = 7
FIRST_COLUMN = "B"

# The finder's base URL, and the name template for its n-th query parameter.
FINDER_URL = "https://finder.example/?isButton=false"
URL_PARAMETER_TEMPLATE = "recordsNo{}"

_PRICE_LIMIT_PATTERN = r"[+-]?[0-9]{1,15}(?:\.[0-9]+)?"
_CODE_PATTERN = "[+-]?[0-9]{1,9}"


def read_scenarios(
    sheets: DataFrame, tabs: Mapping[str, str] = PLATFORM_TABS
) -> DataFrame:
    """Parse and validate each scenario row, populating typed parameters if ``status`` is ``ok``.

    The other statuses are ``empty``, ``incomplete`` and ``bad_number``.
    """
    scenario_rows = sheets.filter(
        col("tab").isin(*tabs.values()) & (col("row_no") >= FIRST_ROW)
    )
    platform_by_tab = map_from_arrays(lit(list(tabs.values())), lit(list(tabs)))
    cells = F.slice(
        coalesce("cells", array()), column_number(FIRST_COLUMN), len(PARAMETERS)
    )
    non_empty_cells = array_remove(
        transform(cells, lambda text: strip(empty_if_null(text))), ""
    )

    raw_values = col("texts")
    codes = F.slice(raw_values, 2, len(SEARCH_CODES))
    has_valid_codes = forall(codes, lambda code: is_full_match(code, _CODE_PATTERN))
    status = (
        when(size(raw_values) == 0, "empty")
        .when(size(raw_values) < len(PARAMETERS), "incomplete")
        .when(
            is_full_match(get(raw_values, 0), _PRICE_LIMIT_PATTERN) & has_valid_codes,
            "ok",
        )
        .otherwise("bad_number")
    )
    valid_values = when(col("status") == "ok", raw_values)
    return with_columns_no_inline(
        scenario_rows.withColumn("texts", non_empty_cells), {"status": status}
    ).select(
        "book_id",
        "row_no",
        platform_by_tab[col("tab")].alias("platform"),
        valid_values[0].cast("double").alias("price_limit"),
        *(
            valid_values[n].cast("int").alias(code)
            for n, code in enumerate(SEARCH_CODES, 1)
        ),
        "status",
    )


def filter_valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return the scenarios that passed validation."""
    return scenarios.filter(col("status") == "ok").drop("status")


def rejected(scenarios: DataFrame) -> DataFrame:
    """Return the scenarios that failed validation, with the rejection ``reason``."""
    invalid = scenarios.filter(col("status") != "ok")
    return invalid.select(*SCENARIO_KEY, col("status").alias("reason"))


def build_capture_list(
    scenarios: DataFrame, pages: DataFrame, finder_url: str = FINDER_URL
) -> DataFrame:
    """Build each valid scenario's ``url`` and flag whether it was ``captured`` in that browser."""
    values = [plain_decimal(col("price_limit")), *map(col, SEARCH_CODES)]
    parameters = {
        URL_PARAMETER_TEMPLATE.format(n): value for n, value in enumerate(values, 1)
    }
    captured = pages.select(
        "book_id",
        "row_no",
        lower("platform").alias("platform"),
        lit(True).alias("captured"),
    )
    urls = scenarios.select(
        *SCENARIO_KEY, add_query_parameters(finder_url, parameters).alias("url")
    )
    return urls.join(captured.distinct(), list(SCENARIO_KEY), "left").fillna(
        False, ["captured"]
    )
