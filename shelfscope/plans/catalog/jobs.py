"""Jobs that update the catalog snapshot and the website's product table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfscope.plans.catalog import cards, changes, history
from shelfscope.plans.catalog.cards import PRODUCT_COLUMNS, PRODUCT_KEY
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.session import materialize, run_concurrently
from shelfscope.sources.databases import SqlTable
from shelfscope.sources.outputs import KeyedTable, VersionedTable, publish
from shelfscope.sources.snapshots import catalog_snapshot_table, read_legacy_catalog
from shelfscope.sources.tables import CATALOG_SNAPSHOT, LISTING_PAGES

log = logging.getLogger(__name__)

_ROLLBACK_LABEL = "rollback"


def product_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the website's Parquet product table, with the catalog schema plus ``updated_at``."""
    schema = f"{CATALOG_SNAPSHOT.schema}, updated_at timestamp_ntz"
    return KeyedTable(spark, path, schema, PRODUCT_KEY)


def upsert_products(table: KeyedTable | SqlTable, products: DataFrame) -> int:
    """Atomically upsert observed ``products`` into ``table`` and return the number of keys."""
    rows = products.select(*PRODUCT_COLUMNS, col("captured_at").alias("updated_at"))
    n_keys = table.upsert(rows)
    log.info("upserted %d products", n_keys)
    return n_keys


def update_product_table(
    spark: SparkSession,
    pages_path: str,
    catalog_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Upsert each product's latest card into ``products`` under ``output_path``; return the table.

    If the table does not exist, it is first seeded from the Parquet catalog at ``catalog_path``.
    Unlike the sync, this also writes unchanged products, so ``updated_at`` is their last-seen time.
    """
    table = product_table(spark, f"{output_path}/products")
    if not table.exists():
        catalog = CATALOG_SNAPSHOT.read(spark, catalog_path)
        table.upsert(catalog.select("*", _snapshot_updated_at()))
    listing_cards = cards.extract_cards(LISTING_PAGES.read(spark, pages_path), profile)
    upsert_products(table, materialize(cards.get_latest_products(listing_cards)))
    return table.read()


def sync_catalog(
    spark: SparkSession,
    pages_path: str,
    snapshot_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
    table: KeyedTable | SqlTable | None = None,
) -> DataFrame:
    """Merge the products from captured listing pages into the catalog.

    Invalid cards are written to ``rejected_cards`` under ``output_path``. New and changed products
    are upserted into ``table``, which defaults to ``products`` under the same path. The snapshot is
    published last, so a retry after a failure detects the same changes and none are lost.

    Returns the published catalog with each product's ``change``.
    """
    snapshots = catalog_snapshot_table(spark, snapshot_path)
    catalog = snapshots.read()
    listing_cards = materialize(
        cards.extract_cards(LISTING_PAGES.read(spark, pages_path), profile)
    )
    merged = materialize(
        changes.merge_catalog(cards.get_latest_products(listing_cards), catalog)
    )

    table = table or product_table(spark, f"{output_path}/products")
    changed = merged.filter(col("change").isin(*changes.UPSERT_CHANGE_TYPES))
    run_concurrently(
        spark,
        lambda: publish(cards.rejected(listing_cards), f"{output_path}/rejected_cards"),
        lambda: upsert_products(table, changed),
    )
    snapshots.publish(merged.select(*PRODUCT_COLUMNS))
    return merged.select(*PRODUCT_COLUMNS, "change")


def roll_back_catalog(
    spark: SparkSession, snapshot_path: str, products_path: str | SqlTable
) -> DataFrame:
    """Roll back the last sync by republishing the previous complete snapshot version.

    Only the diff between the two versions is applied to the product table, atomically. The snapshot
    is published last and labelled, so a failed run can be retried and a rollback is never itself
    rolled back. If there is no previous complete version, the job fails without making changes.

    Returns the resulting state and ``action`` for each product in the rolled-back version.
    """
    snapshots = catalog_snapshot_table(spark, snapshot_path)
    versions = snapshots.versions()
    is_rolled_back = bool(versions) and snapshots.label(versions[-1]) == _ROLLBACK_LABEL
    if is_rolled_back:
        versions.pop()
    if len(versions) < 2:
        raise ValueError(
            f"{snapshot_path} has no earlier complete version to go back to"
        )
    previous, last_synced = map(snapshots.read, versions[-2:])

    if not is_rolled_back:
        table = products_path
        if isinstance(table, str):
            table = product_table(spark, products_path)
        plan = materialize(
            changes.plan_rollback(last_synced, previous).filter(col("action") != "kept")
        )
        is_removed = col("action") == "removed"
        upserts = plan.filter(~is_removed).select(
            *PRODUCT_COLUMNS, _snapshot_updated_at()
        )
        log.info(
            "rolled back %d products", table.upsert(upserts, plan.filter(is_removed))
        )
        snapshots.publish(previous, _ROLLBACK_LABEL)
    return changes.plan_rollback(last_synced, snapshots.read()).filter(
        col("action") != "restored"
    )


def replay_catalog_runs(
    spark: SparkSession,
    pages_path: str,
    catalog_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Backfill the twice-daily sync from a stored Parquet catalog and return a per-run report.

    Under ``output_path``, writes inserts and updates to ``changes``, partitioned by run time, and
    the final catalog to ``snapshot``. All runs are published atomically as one version that replaces
    the previous one, so restarts are idempotent and readers see each run exactly once.
    """
    pages = LISTING_PAGES.read(spark, pages_path)
    parsed = cards.parse_pages(pages, profile).dropDuplicates(["capture_id"])
    run_pages = materialize(
        parsed.withColumn("run_at", history.floor_to_run_time(col("captured_at")))
    )
    catalog = CATALOG_SNAPSHOT.read(spark, catalog_path)
    states = materialize(history.build_product_states(run_pages, catalog, profile))

    is_upsert = col("run_at").isNotNull() & col("change").isin(
        *changes.UPSERT_CHANGE_TYPES
    )
    VersionedTable(spark, f"{output_path}/changes").publish(
        states.filter(is_upsert).select("run_at", *PRODUCT_COLUMNS, "change"),
        partition_by=["run_at"],
    )
    final_catalog = states.filter("is_final").select(*PRODUCT_COLUMNS)
    catalog_snapshot_table(spark, f"{output_path}/snapshot").publish(final_catalog)
    return history.build_run_report(run_pages, states, profile)


def migrate_legacy_catalog(
    spark: SparkSession, legacy_path: str, snapshot_path: str
) -> DataFrame:
    """Publish the legacy JSON export as a new snapshot version, and return that version.

    If a file cannot be read the job fails and nothing is published.
    """
    snapshots = catalog_snapshot_table(spark, snapshot_path)
    return snapshots.read(snapshots.publish(read_legacy_catalog(spark, legacy_path)))


def _snapshot_updated_at() -> Column:
    """Return a null ``updated_at`` for products sourced from a snapshot rather than a page."""
    return lit(None).cast("timestamp_ntz").alias("updated_at")
