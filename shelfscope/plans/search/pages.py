"""Parse ranked titles from the finder's captured result pages."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    lower,
    max_by,
    nullifzero,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfscope.functions.text import collapse_space
from shelfscope.operators.keyed import latest_per_key
from shelfscope.operators.markup import HtmlField, extract_html_items
from shelfscope.plans.search.matching import PAGE_SIZE
from shelfscope.plans.search.scenarios import PLATFORM_TABS, SCENARIO_KEY
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.sources.tables import CAPTURE_ORDER


def read_results(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse each input page into ``slots`` and ``titles`` arrays, and lowercase its platform.

    Only the first ``PAGE_SIZE`` result slots are read. Untitled slots, such as ads, are skipped.
    """

    def is_result(item: Column) -> Column:
        position = item.slot - profile.first_result_slot + 1
        return position.between(1, PAGE_SIZE) & item.title.isNotNull()

    fields = {"title": HtmlField(profile.title_selector)}
    parsed = extract_html_items(pages, ":scope > div", fields, profile.results_selector)
    return parsed.withColumn("items", F.filter("items", is_result)).select(
        *CAPTURE_ORDER,
        "book_id",
        "row_no",
        lower("platform").alias("platform"),
        col("items.slot").alias("slots"),
        transform("items.title", collapse_space).alias("titles"),
    )


def explode_ranked_titles(results: DataFrame) -> DataFrame:
    """Deduplicate pages by ``capture_id`` and return one row per title."""
    deduplicated = results.select("capture_id", "slots", "titles").dropDuplicates(
        ["capture_id"]
    )
    return deduplicated.select(
        "capture_id", posexplode(arrays_zip("slots", "titles"))
    ).select(
        "capture_id",
        (col("pos") + 1).alias("pos"),
        col("col.slots").alias("slot"),
        col("col.titles").alias("title"),
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the ``titles`` from the latest page for each scenario."""
    latest = latest_per_key(results.drop("slots"), SCENARIO_KEY, CAPTURE_ORDER)
    return latest.select(*SCENARIO_KEY, "capture_id", "titles")


def compute_browser_agreement(results: DataFrame) -> DataFrame:
    """Compare the latest pages for each sheet row and each pair of browsers that captured it."""
    platforms = sorted(PLATFORM_TABS)

    def get_latest_titles(platform: str) -> Column:
        order_key = when(col("platform") == platform, struct(*CAPTURE_ORDER))
        return max_by("titles", order_key).alias(platform)

    def build_pair(platform_a: str, platform_b: str) -> Column:
        platform_cols = lit(platform_a).alias("platform_a"), lit(platform_b).alias(
            "platform_b"
        )
        return struct(
            *platform_cols, col(platform_a).alias("a"), col(platform_b).alias("b")
        )

    pairs = array(*(build_pair(*pair) for pair in combinations(platforms, 2)))
    paired_titles = (
        results.groupBy("book_id", "row_no")
        .agg(*map(get_latest_titles, platforms))
        .select("book_id", "row_no", inline(pairs))
        .dropna(subset=["a", "b"])
    )
    match_flags = zip_with(
        "a", "b", lambda title_a, title_b: title_a.eqNullSafe(title_b)
    )
    overlap = try_divide(size(array_intersect("a", "b")), size(array_union("a", "b")))
    return paired_titles.withColumns(
        {
            "n_a": size("a"),
            "n_b": size("b"),
            "first_difference": nullifzero(array_position(match_flags, False)).cast(
                "int"
            ),
            "overlap": coalesce(overlap, lit(1.0)),
        }
    ).drop("a", "b")
