"""Incrementally update the catalog from a stream of listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.keyed import latest_per_key, split_by_keys, union_all
from shelfscope.plans.catalog import cards
from shelfscope.plans.catalog.cards import PRODUCT_KEY
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.sources.outputs import KeyedTable, VersionedTable
from shelfscope.sources.tables import CATALOG_SNAPSHOT, LISTING_PAGES
from shelfscope.streaming.runner import run_stream


def catalog_version_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the table of per-batch catalog snapshots written by ``follow_listing_pages``."""
    schema = f"{CATALOG_SNAPSHOT.schema}, seen_at timestamp_ntz, capture_id bigint"
    return VersionedTable(spark, f"{output_path}/catalog", schema)


def rejected_cards(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of invalid cards rejected by ``follow_listing_pages``."""
    schema = "capture_id bigint, card_pos int, reason string"
    return KeyedTable(
        spark, f"{output_path}/rejected_cards", schema, ["capture_id", "card_pos"]
    )


def follow_listing_pages(
    spark: SparkSession,
    pages_path: str,
    catalog_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Merge incoming pages into the catalog, seeded from the Parquet table at ``catalog_path``.

    Each batch publishes a full snapshot to ``catalog`` under ``output_path``. Products store their
    latest capture's timestamp and id, so late or duplicate pages cannot overwrite newer data.
    Only the products present in a batch are shuffled. Returns the latest snapshot.
    """
    catalog_table = catalog_version_table(spark, output_path)

    def read_current_catalog() -> DataFrame:
        if catalog_table.versions():
            return catalog_table.read()
        return union_all(
            catalog_table.read(), CATALOG_SNAPSHOT.read(spark, catalog_path)
        )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        rejected_cards(spark, output_path).upsert(cards.rejected(batch_df))
        updates = cards.kept(batch_df).withColumnRenamed("captured_at", "seen_at")
        matched, unmatched = split_by_keys(read_current_catalog(), updates, PRODUCT_KEY)
        order_by = ["seen_at", "capture_id", "card_pos"]
        latest = latest_per_key(union_all(matched, updates), PRODUCT_KEY, order_by)
        catalog_table.publish_batch(
            union_all(unmatched, latest.drop("card_pos")), batch_no
        )

    pages = LISTING_PAGES.stream(spark, pages_path, files_per_batch)
    run_stream(
        cards.extract_cards(pages, profile), write_batch, output_path, poll_seconds
    )
    return read_current_catalog()
