"""Compare expected titles from the database with the actual titles on a page, by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    inline,
    size,
    struct,
    transform,
    when,
)

from shelfscope.functions.cells import format_flag
from shelfscope.operators.grids import build_column_writes
from shelfscope.operators.keyed import union_all
from shelfscope.operators.skew import skew_join
from shelfscope.plans.search.matching import (
    prepare_searchable_products,
    with_first_page,
)
from shelfscope.plans.search.pages import get_latest_results
from shelfscope.plans.search.scenarios import SCENARIO_KEY
from shelfscope.session import materialize

# Verdict labels (Korean for "match" and "mismatch"), and the tab and column they are written to.
MATCH, MISMATCH = "일치", "불일치"
VERDICT_TAB = "check_data"
VERDICT_COLUMN = "O"

VERDICT_COLUMNS = ("n_expected", "n_actual", "n_mismatch", "verdict", "strict_verdict")
DIFFERENCE_COLUMNS = (*SCENARIO_KEY, "pos", "kind", "expected", "actual")


def with_expected_titles(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``expected_titles``, the titles on each search's first page."""
    first_pages = with_first_page(searches, products)
    return first_pages.withColumn("expected_titles", col("page.product_title")).drop(
        "page"
    )


def join_expected_and_actual(
    searches: DataFrame, products: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each search's ``expected_titles`` with the ``titles`` of its latest page, if any."""
    expected = with_expected_titles(searches, products)
    comparison = expected.join(get_latest_results(results), list(SCENARIO_KEY), "left")
    return comparison.withColumn("titles", coalesce("titles", array()))


def with_verdicts(comparison: DataFrame) -> DataFrame:
    """Add the ``VERDICT_COLUMNS``.

    ``verdict`` compares only positions present in both arrays, so even an empty page matches.
    ``strict_verdict`` also requires the arrays to have the same length.
    """
    mismatches = F.filter(_diff_title_arrays(), lambda diff: diff.kind == "differs")
    with_counts = comparison.withColumns(
        {
            "n_expected": size("expected_titles").cast("bigint"),
            "n_actual": size("titles").cast("bigint"),
            "n_mismatch": size(mismatches).cast("bigint"),
        }
    )
    titles_match = col("n_mismatch") == 0
    lengths_match = col("n_expected") == col("n_actual")
    return with_counts.withColumns(
        {
            "verdict": format_flag(titles_match, MATCH, MISMATCH),
            "strict_verdict": format_flag(
                titles_match & lengths_match, MATCH, MISMATCH
            ),
        }
    )


def explode_differences(comparison: DataFrame) -> DataFrame:
    """Return one row per mismatched position, labelled ``differs``, ``missing`` or ``extra``."""
    return comparison.select("*", inline(_diff_title_arrays()))


def build_verdict_writes(verdicts: DataFrame) -> DataFrame:
    """Build the cell write for each sheet row's verdict. A row matches only if all browsers do."""
    mismatch_counts = verdicts.groupBy("book_id", "row_no").agg(
        F.sum("n_mismatch").alias("n_mismatch")
    )
    verdict = format_flag(col("n_mismatch") == 0, MATCH, MISMATCH)
    return build_column_writes(mismatch_counts, VERDICT_TAB, VERDICT_COLUMN, verdict)


def diagnose_mismatches(comparison: DataFrame, products: DataFrame) -> DataFrame:
    """Classify the ``cause`` of each displayed title that is not expected at its position."""
    displayed = explode_differences(comparison).filter(col("kind") != "missing")
    mismatches = displayed.select(
        *SCENARIO_KEY,
        "pos",
        col("actual").alias("title"),
        "codes",
        col("price").alias("price_limit"),
        array_contains("expected_titles", col("actual")).alias("is_expected"),
    )
    # Aggregating a string column leaves the titles partitioned and sorted as the join requires.
    is_known = F.min("product_title").isNotNull().alias("is_known")
    known_titles = products.groupBy(col("product_title").alias("title")).agg(is_known)
    min_prices = (
        prepare_searchable_products(products)
        .groupBy(col("product_title").alias("title"), "codes")
        .agg(F.min("price").alias("lowest"))
    )
    position_key = [*SCENARIO_KEY, "pos"]
    # Misplaced titles are identified from the expected titles alone, so they skip the lookups.
    mismatches = materialize(mismatches)
    is_misplaced = col("is_expected").eqNullSafe(True)
    unexpected = skew_join(
        mismatches.filter(~is_misplaced),
        known_titles,
        ["title"],
        spread_by=position_key,
    )
    unexpected = skew_join(
        materialize(unexpected), min_prices, ["title", "codes"], spread_by=position_key
    )
    cause = (
        when(is_misplaced, "misplaced")
        .when(col("lowest") <= col("price_limit"), "beyond_page")
        .when(col("lowest").isNotNull(), "over_limit")
        .when(col("is_known"), "not_matching")
        .otherwise("unknown")
    )
    combined = union_all(mismatches.filter(is_misplaced), unexpected)
    return combined.select(*position_key, "title", cause.alias("cause"))


def _diff_title_arrays() -> Column:
    def compare_titles(pair: Column, index: Column) -> Column:
        kind = (
            when(index >= size("titles"), "missing")
            .when(index >= size("expected_titles"), "extra")
            .when(~pair.expected_titles.eqNullSafe(pair.titles), "differs")
        )
        return struct(
            (index + 1).alias("pos"),
            kind.alias("kind"),
            pair.expected_titles.alias("expected"),
            pair.titles.alias("actual"),
        )

    diffs = transform(arrays_zip("expected_titles", "titles"), compare_titles)
    return F.filter(diffs, lambda diff: diff.kind.isNotNull())
