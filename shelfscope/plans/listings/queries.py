"""Daily listing queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import DEFAULT_AS_OF
from shelfscope.plans.listings import names, presence, prices
from shelfscope.sources.tables import DAILY_LISTING


def variant_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's products, flagging those whose name requires a variant lookup."""
    return names.build_lookup_worklist(DAILY_LISTING.load(spark, data_dir))


def plain_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build option rows directly from the listing for products that need no lookup."""
    return names.build_plain_product_rows(DAILY_LISTING.load(spark, data_dir))


def frequent_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that make up at least 1% of all rows; each such row is expanded separately."""
    return names.find_frequent_names(DAILY_LISTING.load(spark, data_dir))


def new_since_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's rows for products that were not listed on the previous day."""
    return presence.find_new_rows(DAILY_LISTING.load(spark, data_dir))


def continuing_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's rows for products also listed the previous day, with the previous price."""
    return presence.find_continuing_rows(DAILY_LISTING.load(spark, data_dir))


def relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows for relisted products, with the length of the listing gap."""
    return presence.find_relisted_rows(DAILY_LISTING.load(spark, data_dir))


def listing_day_comparison(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the products on ``as_of`` with the previous day's, reading only those two days."""
    return presence.compare_with_previous_day(
        DAILY_LISTING.load(spark, data_dir), as_of
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product churn counts per calendar day."""
    return presence.compute_daily_churn(DAILY_LISTING.load(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous date ranges in which each product was listed."""
    return presence.compute_listing_spells(DAILY_LISTING.load(spark, data_dir))


def approx_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and cumulative distinct product counts for each day."""
    return presence.estimate_assortment_size(DAILY_LISTING.load(spark, data_dir))


def listing_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price history of each product."""
    return prices.aggregate_daily_prices(DAILY_LISTING.load(spark, data_dir))


def listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index over matched products."""
    return prices.price_index(DAILY_LISTING.load(spark, data_dir))


def listing_discount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each advertised discount against the row's list and sale prices."""
    return prices.check_discounts(DAILY_LISTING.load(spark, data_dir))


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far enough from the product's median to suggest an extra or missing digit."""
    return prices.find_price_outliers(DAILY_LISTING.load(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles, which help detect bad data loads."""
    return prices.estimate_price_quantiles(DAILY_LISTING.load(spark, data_dir))
