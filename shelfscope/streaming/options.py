"""Track variant lookups from streams of listing rows and option panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, size, when

from shelfscope.operators.keyed import union_all
from shelfscope.plans.listings.names import (
    PRODUCT_DAY_KEY,
    filter_dated_rows,
    suggests_variants,
)
from shelfscope.plans.options import panels
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.sources.outputs import KeyedTable
from shelfscope.sources.tables import DAILY_LISTING, OPTION_SCREENS
from shelfscope.streaming.runner import run_stream


def variant_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of priced options per product and day from ``follow_option_panels``."""
    schema = (
        "list_date date, product_name string, capture_id bigint, options array<struct<"
        "option_name string, option_price string, list_price string, discount_rate string, "
        "sale_price string, sold_out boolean>>"
    )
    return KeyedTable(spark, f"{output_path}/options", schema, PRODUCT_DAY_KEY)


def lookup_queue(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of all lookups tracked by ``follow_pending_lookups``, pending or not."""
    schema = "list_date date, product_name string, n_rows bigint, n_tries bigint, is_pending boolean"
    return KeyedTable(spark, f"{output_path}/queue", schema, PRODUCT_DAY_KEY)


def follow_option_panels(
    spark: SparkSession,
    screens_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Upsert the options from the latest panel per product and day, and return them with prices.

    ``options`` under ``output_path`` stores all options for a product and day in one row, so a
    newer capture replaces them atomically even if it has fewer options, or none.
    """
    screens = OPTION_SCREENS.stream(spark, screens_path, files_per_batch)
    latest = panels.get_latest_panels(panels.read_panels(screens, profile))
    latest = latest.withColumn("options", panels.parse_option_prices(profile))
    table = variant_table(spark, output_path)
    run_stream(
        latest, lambda batch_df, _: table.upsert(batch_df), output_path, poll_seconds
    )
    priced = panels.explode_options(table.read(), col("options"))
    return priced.select(
        *PRODUCT_DAY_KEY, "option_no", "capture_id", *panels.PRICED_COLUMNS
    )


def follow_pending_lookups(
    spark: SparkSession,
    listing_path: str,
    screens_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Maintain and return the ``queue`` of listed products whose variants are still unknown.

    Both inputs feed one aggregation per product and day, so arrival order does not matter.
    Any panel with options permanently resolves the lookup.
    """
    needs_lookup = suggests_variants(col("product_name"))
    listing = filter_dated_rows(
        DAILY_LISTING.stream(spark, listing_path, files_per_batch)
    ).filter(needs_lookup)
    screens = filter_dated_rows(
        OPTION_SCREENS.stream(spark, screens_path, files_per_batch)
    ).filter(needs_lookup)

    # Every capture counts as an attempt, but only option panels need to be parsed.
    panel_body = when(panels.is_option_panel(profile), col("body"))
    parsed = panels.parse_dumps(screens.withColumn("body", panel_body), profile)
    attempts = panels.with_options(parsed, profile).select(
        *PRODUCT_DAY_KEY, "capture_id", (size("options") > 0).alias("settles")
    )
    events = union_all(listing.select(*PRODUCT_DAY_KEY, "row_no"), attempts)
    lookups = (
        events.dropDuplicates(["row_no", "capture_id"])
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            count("row_no").alias("n_rows"),
            count("capture_id").alias("n_tries"),
            ((count("row_no") > 0) & (count_if("settles") == 0)).alias("is_pending"),
        )
    )
    queue = lookup_queue(spark, output_path)
    run_stream(
        lookups, lambda batch_df, _: queue.upsert(batch_df), output_path, poll_seconds
    )
    return queue.read().filter("is_pending").drop("is_pending")
