"""Evaluate searches against the product table.

A product matches a search if all twelve codes are equal and its price is within the limit. A
direct join of scenarios and products would fan out on common code combinations. Because results
are ranked by price, a scenario's page is instead computed as a prefix of the twenty cheapest
products for its code combination, and its match count as a cumulative count.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfscope.operators.ordered import with_cumulative_count
from shelfscope.operators.skew import build_hot_key_predicate, skew_join
from shelfscope.plans.search.scenarios import SCENARIO_KEY
from shelfscope.sources.tables import SEARCH_CODES

PAGE_SIZE = 20


def search(
    products: DataFrame, price_limit: float, codes: Mapping[str, int]
) -> DataFrame:
    """Return the products matching one search. All predicates are pushed down to the source."""
    if set(codes) != set(SEARCH_CODES):
        raise ValueError(
            f"a search needs exactly these codes: {', '.join(SEARCH_CODES)}"
        )
    predicates = [col(code) == codes[code] for code in SEARCH_CODES]
    matches = products.filter(
        reduce(and_, predicates, col("price") <= floor(lit(price_limit)))
    )
    return matches.select("product_id", "product_title", "price")


def prepare_searches(scenarios: DataFrame) -> DataFrame:
    """Convert valid scenarios to searches with a ``codes`` struct and a floored ``price`` limit."""
    price = floor("price_limit").alias("price")
    return scenarios.select(*SCENARIO_KEY, struct(*SEARCH_CODES).alias("codes"), price)


def prepare_searchable_products(products: DataFrame) -> DataFrame:
    """Drop products with a null price or code, and pack the codes into a ``codes`` struct."""
    complete_products = products.dropna(subset=["price", *SEARCH_CODES])
    codes = struct(*SEARCH_CODES).alias("codes")
    return complete_products.select("product_id", "product_title", "price", codes)


def with_first_page(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``page``, an array of the first twenty products matching each search."""
    entries = collect_list(struct("pos", "product_id", "product_title", "price"))
    cheapest = (
        _get_cheapest_products(products)
        .groupBy("codes")
        .agg(sort_array(entries).alias("page"))
    )
    page = F.filter("page", lambda product: product.price <= col("price"))
    # Salt only the hot keys, because the page array is large and is replicated for every salt.
    salt_key = when(build_hot_key_predicate(searches, ["codes"]), struct(*SCENARIO_KEY))
    joined = skew_join(searches, cheapest, ["codes"], spread_by=[salt_key])
    return joined.withColumn("page", coalesce(page, array()))


def build_expected_results(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per search and first-page product, with the search's total match count."""
    counts = with_cumulative_count(
        searches, prepare_searchable_products(products), ["codes"], "price", "n_matches"
    )
    return with_first_page(counts, products).select(
        *SCENARIO_KEY, inline("page"), "n_matches"
    )


def compute_product_coverage(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Count the searches that match each product and those that show it on their first page."""

    def negate_prices(df: DataFrame) -> DataFrame:
        return df.withColumn("price", -col("price").cast("decimal(20)"))

    candidates = negate_prices(prepare_searchable_products(products))
    limits = negate_prices(searches)
    counts = with_cumulative_count(candidates, limits, ["codes"], "price", "n_matching")
    coverage = (
        products.select("product_id")
        .join(counts.select("product_id", "n_matching"), "product_id", "left")
        .join(
            _get_cheapest_products(products).select("product_id", "pos"),
            "product_id",
            "left",
        )
    )
    status = (
        when(col("n_matching").isNull(), "unsearchable")
        .when(col("n_matching") == 0, "untested")
        .when(col("pos").isNull(), "hidden")
        .otherwise("shown")
    )
    return coverage.select(
        "product_id",
        zeroifnull("n_matching").alias("n_matching"),
        when(col("pos").isNotNull(), col("n_matching")).otherwise(0).alias("n_shown"),
        status.alias("status"),
    )


def _get_cheapest_products(products: DataFrame) -> DataFrame:
    """Return the first page per code combination. Spark limits each task before the shuffle."""
    pos = row_number().over(Window.partitionBy("codes").orderBy("price", "product_id"))
    return (
        prepare_searchable_products(products)
        .withColumn("pos", pos)
        .filter(col("pos") <= PAGE_SIZE)
    )
