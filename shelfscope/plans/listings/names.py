"""Classify listing rows by product name: blank, plain product, or product with possible variants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from shelfscope.functions.text import SPACE, has_text, empty_if_null, remove_phrases
from shelfscope.operators.skew import SaltedGroups
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile

PRODUCT_DAY_KEY = ("list_date", "product_name")
OPTION_FIELDS = (
    "option_name",
    "option_price",
    "kind",
    "list_price",
    "discount_rate",
    "sale_price",
)

# Fields that may contain the app's delivery label, which must be stripped.
LABELLED_FIELDS = ("option_name", "kind")

# Regex patterns for product names that suggest the product has variants.
VARIANT_PATTERNS = {
    "option": "옵션",
    "pick_n": "택[0-9]",
    "n_kinds": "[0-9]종",
    "n_bunches": "[0-9]송이",
    "choice": "선택",
    "mix_and_match": "골라담기",
    "range": "~",
    "best_n": f"BEST{SPACE}*[0-9]",
    "alternatives": "/",
}


def filter_dated_rows(listing: DataFrame) -> DataFrame:
    """Return rows with a non-null ``list_date``."""
    return listing.filter(col("list_date").isNotNull())


def filter_named_rows(listing: DataFrame) -> DataFrame:
    """Return rows with a non-blank ``product_name``."""
    return listing.filter(has_text(col("product_name")))


def suggests_variants(
    name: Column, patterns: Mapping[str, str] = VARIANT_PATTERNS
) -> Column:
    """Check whether a name matches a variant pattern, which justifies the slow in-app lookup."""
    return name.rlike("|".join(patterns.values()))


def is_plain_product(name: Column) -> Column:
    """Check whether a name indicates a product without variants; false if null or blank."""
    return has_text(name) & ~suggests_variants(name)


def build_lookup_worklist(listing: DataFrame) -> DataFrame:
    """Return one row per product and day with a ``needs_lookup`` flag."""
    products = filter_named_rows(filter_dated_rows(listing)).groupBy(*PRODUCT_DAY_KEY)
    return products.agg(
        count("*").alias("n_rows"), F.min("row_no").alias("first_row_no")
    ).withColumn("needs_lookup", suggests_variants(col("product_name")))


def agg_first_row_values(profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Aggregate a group to a struct of the cleaned ``OPTION_FIELDS`` from its first listing row."""

    def clean_field(field: str) -> Column:
        labels = [profile.delivery_label] if field in LABELLED_FIELDS else []
        return remove_phrases(empty_if_null(col(field)), labels).alias(field)

    return min_by(struct(*map(clean_field, OPTION_FIELDS)), "row_no")


def build_plain_product_rows(
    listing: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, ranged: bool = False
) -> DataFrame:
    """Return rows for products without variants, using values from their first row that day.

    If ``ranged`` is set, the output is range-partitioned by date, which costs one extra scan.
    """
    plain_rows = filter_named_rows(filter_dated_rows(listing)).filter(
        ~suggests_variants(col("product_name"))
    )
    products = SaltedGroups(plain_rows, PRODUCT_DAY_KEY, spread_by=["row_no"])
    rows = products.with_aggregate("first", agg_first_row_values(profile), ranged)
    return rows.select("row_no", *PRODUCT_DAY_KEY, "first.*")


def find_frequent_names(listing: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return product names that account for at least ``min_share`` of all named rows.

    Counts are exact. Map-side partial aggregation makes this only slightly costlier than a sketch.
    """
    counts = (
        filter_named_rows(listing)
        .groupBy("product_name")
        .agg(count("*").alias("n_estimate"))
    )
    total = filter_named_rows(listing).agg(count("*")).scalar()
    return counts.filter(col("n_estimate") / total >= min_share)
