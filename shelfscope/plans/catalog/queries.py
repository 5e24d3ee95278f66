"""Catalog queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import DEFAULT_AS_OF
from shelfscope.plans.catalog import cards, changes, history, identity, jobs, specs
from shelfscope.session import new_scratch_folder
from shelfscope.sources.snapshots import catalog_snapshot_table
from shelfscope.sources.tables import CATALOG_SNAPSHOT, LISTING_PAGES, SEARCH_PRODUCTS


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product cards from the captured pages with their validation status."""
    return cards.extract_distinct_cards(LISTING_PAGES.load(spark, data_dir)).drop(
        "captured_at"
    )


def catalog_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a sync would insert or update, with their changed fields."""
    products = cards.get_latest_products(_load_cards(spark, data_dir))
    return changes.detect_catalog_changes(
        products, CATALOG_SNAPSHOT.load(spark, data_dir)
    )


def catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync from the stored catalog and return the result with each row's change type."""
    output_path = new_scratch_folder(spark, "catalog-sync")
    snapshot_path = f"{output_path}/snapshot"
    catalog_snapshot_table(spark, snapshot_path).publish(
        CATALOG_SNAPSHOT.load(spark, data_dir)
    )
    return jobs.sync_catalog(
        spark, LISTING_PAGES.path(data_dir), snapshot_path, output_path
    )


def catalog_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest card into the website's product table and return the table."""
    pages_path = LISTING_PAGES.path(data_dir)
    catalog_path = CATALOG_SNAPSHOT.path(data_dir)
    return jobs.update_product_table(
        spark, pages_path, catalog_path, new_scratch_folder(spark, "product-table")
    )


def catalog_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured pages in order and report the changes of each 09:00 and 21:00 run."""
    pages_path = LISTING_PAGES.path(data_dir)
    catalog_path = CATALOG_SNAPSHOT.path(data_dir)
    return jobs.replay_catalog_runs(
        spark, pages_path, catalog_path, new_scratch_folder(spark, "catalog-replay")
    )


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods."""
    return history.build_price_periods(
        cards.extract_distinct_cards(LISTING_PAGES.load(spark, data_dir))
    )


def catalog_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 products with the largest price drop relative to their stored price."""
    return changes.rank_price_drops(catalog_delta(spark, data_dir))


def catalog_stale_products(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return products not observed for a week. They accumulate because the sync never deletes."""
    catalog = CATALOG_SNAPSHOT.load(spark, data_dir)
    return changes.find_stale_products(_load_cards(spark, data_dir), catalog, as_of)


def catalog_spec_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the synced catalog's specs into labels, quantities and units for product filtering."""
    products = cards.get_latest_products(_load_cards(spark, data_dir))
    catalog = changes.merge_catalog(products, CATALOG_SNAPSHOT.load(spark, data_dir))
    return specs.parse_spec_attributes(catalog)


def search_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each name is in both the search table and the catalog at the same price."""
    return changes.detect_search_drift(
        SEARCH_PRODUCTS.load(spark, data_dir), CATALOG_SNAPSHOT.load(spark, data_dir)
    )


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names that refer to the same product, based on shared detail URLs."""
    catalog = CATALOG_SNAPSHOT.load(spark, data_dir)
    return identity.cluster_product_names(_load_cards(spark, data_dir), catalog)


def similar_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of catalog names similar enough to be likely duplicates."""
    return identity.find_near_duplicate_names(CATALOG_SNAPSHOT.load(spark, data_dir))


def _load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.extract_cards(LISTING_PAGES.load(spark, data_dir))
