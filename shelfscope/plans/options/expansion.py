"""Expand listed products into their variants and build the backend payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from shelfscope.functions.text import has_text
from shelfscope.operators.ordered import OrderedGroups
from shelfscope.operators.skew import SaltedGroups
from shelfscope.plans.listings.names import (
    OPTION_FIELDS,
    PRODUCT_DAY_KEY,
    filter_dated_rows,
    agg_first_row_values,
    suggests_variants,
)
from shelfscope.plans.options.panels import (
    OPTION_KIND,
    get_latest_panels,
    parse_option_prices,
)
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.sources.tables import LISTING_HEADERS

OUTCOMES = ("blank", "plain", "expanded", "no_panel", "no_pairs")
PAYLOAD_BATCH_SIZE = 50


def resolve_product_outcomes(
    listing: DataFrame, panels: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return ``n_rows``, ``outcome`` and ``options`` for each listed product and day.

    A ``plain`` product uses the values of its first row; an ``expanded`` one uses the options of
    its latest panel. Each product is resolved once per day, regardless of duplicate listing rows.
    """

    def to_listing_struct(option: Column) -> Column:
        with_kind = option.withField("kind", lit(OPTION_KIND))
        return struct(*(with_kind[field].alias(field) for field in OPTION_FIELDS))

    name = col("product_name")
    panel_options = get_latest_panels(panels.filter(suggests_variants(name))).select(
        *PRODUCT_DAY_KEY,
        transform(parse_option_prices(profile), to_listing_struct).alias("options"),
    )
    outcome = (
        when(~has_text(name), "blank")
        .when(~suggests_variants(name), "plain")
        .when(col("options").isNull(), "no_panel")
        .when(size("options") == 0, "no_pairs")
        .otherwise("expanded")
    )
    options = when(col("outcome") == "plain", array("first")).otherwise(col("options"))
    return (
        _group_by_product_day(listing)
        .agg(count("*").alias("n_rows"), agg_first_row_values(profile).alias("first"))
        .join(panel_options, list(PRODUCT_DAY_KEY), "left")
        .withColumn("outcome", outcome)
        .withColumn("options", options)
        .drop("first")
    )


def expand_listing_rows(listing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Explode each listing row into one row per product option; plain rows get ``option_no`` 0."""
    return expand_rows_with_outcomes(
        listing, outcomes.filter(size("options") > 0)
    ).drop("outcome")


def expand_rows_with_outcomes(
    listing: DataFrame, outcomes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Like ``expand_listing_rows``, but include ``outcome`` and keep rows that have no options."""
    rows = (
        _group_by_product_day(listing)
        .attach(outcomes)
        .select("*", posexplode_outer("options"))
    )
    option_no = when(col("outcome") == "expanded", col("pos") + 1).otherwise(0)
    return rows.select(
        "row_no",
        option_no.alias("option_no"),
        *extra_columns,
        *PRODUCT_DAY_KEY,
        "col.*",
        "outcome",
    )


def rejected_rows(listing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the listing rows whose lookup found no options, with the ``reason``."""
    failed_lookups = outcomes.filter(col("outcome").isin("no_panel", "no_pairs"))
    rows = _group_by_product_day(
        listing.filter(suggests_variants(col("product_name")))
    ).attach(failed_lookups)
    return rows.select("row_no", *PRODUCT_DAY_KEY, col("outcome").alias("reason"))


def build_payloads(rows: DataFrame, batch_size: int = PAYLOAD_BATCH_SIZE) -> DataFrame:
    """Split each day's expanded rows into batches of ``batch_size``, each with a JSON ``body``."""
    ordered_groups = OrderedGroups(rows, ["list_date"], ["row_no", "option_no"])
    product = struct(
        *(col(f).cast("string").alias(key) for f, key in LISTING_HEADERS.items())
    )
    entries = collect_list(struct("row_no", "option_no", product.alias("product")))
    body = struct(sort_array(entries)["product"].alias("products"))
    return (
        ordered_groups.with_batch_number("batch_no", batch_size)
        .groupBy("list_date", "batch_no")
        .agg(
            count("*").cast("int").alias("n_rows"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            to_json(body, {"ignoreNullFields": "false"}).alias("body"),
        )
    )


def summarize_daily_progress(outcomes: DataFrame, written_rows: DataFrame) -> DataFrame:
    """Count the listing rows with each outcome and the option rows written, per day."""

    def count_outcome(outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col("n_rows")).otherwise(0))

    outcome_counts = outcomes.groupBy("list_date").agg(
        F.sum("n_rows").alias("n_listed"),
        *(count_outcome(outcome).alias(f"n_{outcome}") for outcome in OUTCOMES),
    )
    written_counts = written_rows.groupBy("list_date").agg(
        count("*").alias("n_written")
    )
    n_completed = col("n_plain") + col("n_expanded")
    n_expected = col("n_listed") - col("n_blank")
    report = outcome_counts.join(written_counts, "list_date", "left").fillna(
        0, ["n_written"]
    )
    return report.withColumn("percent_done", try_divide(100 * n_completed, n_expected))


def _group_by_product_day(listing: DataFrame) -> SaltedGroups:
    return SaltedGroups(
        filter_dated_rows(listing), PRODUCT_DAY_KEY, spread_by=["row_no"]
    )
