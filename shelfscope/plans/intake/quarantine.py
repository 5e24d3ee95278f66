"""Build a unified data quality report of valid and invalid records across all inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from shelfscope.functions.cells import format_flag
from shelfscope.operators.keyed import union_all
from shelfscope.plans.audit.offers import parse_offers
from shelfscope.plans.audit.watchlist import WATCHLIST_KEY, parse_watchlist
from shelfscope.plans.catalog.cards import extract_cards
from shelfscope.plans.census.sightings import SCREEN_KEY, read_cards
from shelfscope.plans.options.screens import classify_screens
from shelfscope.plans.search.scenarios import SCENARIO_KEY, read_scenarios
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile

# Excluded cards are accepted because they are well-formed, just out of scope for the catalog.
ACCEPTED_STATUSES = ("ok", "kept", "excluded")


def validate_inputs(
    listing_pages: DataFrame,
    offer_pages: DataFrame,
    seller_rules: DataFrame,
    option_screens: DataFrame,
    card_screens: DataFrame,
    sheets: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Union the ``count_by_status`` results for every record type that the jobs read."""
    screen_status = format_flag(col("well_formed"), "ok", "malformed")
    sightings = read_cards(card_screens, profile).dropna(subset=["card_pos"])
    return union_all(
        count_by_status(
            "listing_cards",
            extract_cards(listing_pages, profile),
            ["capture_id", "card_pos"],
        ),
        count_by_status("watchlist_load", parse_watchlist(sheets), WATCHLIST_KEY),
        count_by_status(
            "offer_fields", parse_offers(offer_pages, seller_rules), ["capture_id"]
        ),
        count_by_status("card_sightings", sightings, [*SCREEN_KEY, "card_pos"]),
        count_by_status("scenario_load", read_scenarios(sheets), SCENARIO_KEY),
        count_by_status(
            "screen_triage",
            classify_screens(option_screens).withColumn("status", screen_status),
            ["capture_id"],
        ),
    )


def count_by_status(
    source: str, records: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Count distinct records by ``status``; each invalid record gets its own row and a JSON key."""
    is_invalid = ~col("status").isin(*ACCEPTED_STATUSES)
    record_key = when(is_invalid, to_json(struct(*key_columns))).alias("record_key")
    return (
        records.select(*key_columns, "status")
        .distinct()
        .groupBy(lit(source).alias("source"), "status", record_key)
        .agg(count("*").alias("n_records"))
    )


def rejects(status_counts: DataFrame) -> DataFrame:
    """Return the source, key and rejection reason for every invalid record."""
    invalid_records = status_counts.dropna(subset=["record_key"])
    return invalid_records.select("source", "record_key", col("status").alias("reason"))


def summarize_status_counts(status_counts: DataFrame) -> DataFrame:
    """Return the count and share of each source's records by status."""
    totals = status_counts.groupBy("source", "status").agg(
        F.sum("n_records").alias("n_records")
    )
    return totals.withColumns(
        {
            "share": col("n_records")
            / F.sum("n_records").over(Window.partitionBy("source")),
            "quarantined": ~col("status").isin(*ACCEPTED_STATUSES),
        }
    )
