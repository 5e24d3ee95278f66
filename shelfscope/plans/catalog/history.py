"""Catalog history: price validity periods and the changes made by each scheduled run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    make_dt_interval,
    pmod,
    struct,
    when,
)

from shelfscope.functions.prices import amount
from shelfscope.operators.keyed import classify_change, latest_per_key, union_all
from shelfscope.operators.ordered import OrderedGroups
from shelfscope.plans.catalog.cards import (
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    REJECTED_STATUSES,
    OBSERVATION_ORDER,
    explode_cards,
    kept,
)
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile

# The sync runs twice a day, at 09:00 and 21:00.
FIRST_RUN_HOUR = 9
HOURS_BETWEEN_RUNS = 12


def build_price_periods(cards: DataFrame) -> DataFrame:
    """Collapse a product's consecutive observations with equal price text into SCD Type 2 periods."""
    observations = kept(cards).select("model_name", "price_text", *OBSERVATION_ORDER)
    by_product = OrderedGroups(observations, PRODUCT_KEY, OBSERVATION_ORDER)
    numbered = by_product.with_run_number("run", "price_text")

    # Also emit each observation as a candidate end of the previous period to avoid a self-join.
    exploded = numbered.withColumn("version", explode(array("run", col("run") - 1)))
    is_in_period = col("run") == col("version")
    periods = (
        exploded.filter(col("version") > 0)
        .groupBy("model_name", "version")
        .agg(
            F.max(when(is_in_period, col("price_text"))).alias("price_text"),
            F.min(when(is_in_period, col("captured_at"))).alias("valid_from"),
            F.min(when(~is_in_period, col("captured_at"))).alias("valid_to"),
            count_if(is_in_period).alias("n_sightings"),
        )
    )
    return periods.select(
        "model_name",
        col("version").cast("int"),
        "price_text",
        amount(col("price_text")).alias("price"),
        "valid_from",
        "valid_to",
        "n_sightings",
    )


def floor_to_run_time(captured_at: Column) -> Column:
    """Return the latest scheduled run time at or before ``captured_at``."""
    hour = F.hour(captured_at)
    run_hour = hour - pmod(hour - FIRST_RUN_HOUR, lit(HOURS_BETWEEN_RUNS))
    return captured_at.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=run_hour
    )


def build_product_states(
    run_pages: DataFrame, catalog: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return each product's stored state (null ``run_at``) and its state per run that observed it.

    ``run_pages`` are parsed pages with a ``run_at``. A run's effect on a product depends only on
    that product's previous state, so one window replays all runs, with a row per product and run.
    ``is_final`` marks the state after the last run.
    """
    observations = kept(explode_cards(run_pages, profile))
    latest_per_run = latest_per_key(
        observations, [*PRODUCT_KEY, "run_at"], OBSERVATION_ORDER
    )
    states = union_all(latest_per_run.drop(*OBSERVATION_ORDER), catalog)
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy(asc_nulls_first("run_at"))
    fields = struct(*PRODUCT_FIELDS)
    return states.withColumns(
        {
            "change": classify_change(fields, lag(fields).over(product_window)),
            "is_final": lead("run_at").over(product_window).isNull(),
        }
    )


def build_run_report(
    run_pages: DataFrame, states: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Report distinct pages, rejected and excluded cards, changes and catalog size for each run."""
    status, change = col("status"), col("change")
    events = union_all(
        run_pages.select("run_at", lit(True).alias("is_page")),
        explode_cards(run_pages, profile).select("run_at", "status"),
        states.select("run_at", "change"),
    )
    run_stats = events.groupBy("run_at").agg(
        count("is_page").alias("n_pages"),
        count_if(status.isin(*REJECTED_STATUSES)).alias("n_rejected"),
        count_if(status == "excluded").alias("n_excluded"),
        count_if(change == "insert").alias("n_inserted"),
        count_if(change == "update").alias("n_updated"),
        count_if(change == "unchanged").alias("n_unchanged"),
    )
    # An unpartitioned window is safe at two rows per day. Stored products count as inserts with a
    # null run_at, which sorts first.
    catalog_size = F.sum("n_inserted").over(Window.orderBy(asc_nulls_first("run_at")))
    return run_stats.withColumn("catalog_size", catalog_size).dropna(subset=["run_at"])
