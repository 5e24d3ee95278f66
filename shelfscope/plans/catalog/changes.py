"""Change detection between observed products and the stored catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    row_number,
    when,
)

from shelfscope.functions.prices import amount
from shelfscope.operators.keyed import changed_fields, compare_by_key, union_all
from shelfscope.plans.catalog.cards import PRODUCT_FIELDS, PRODUCT_KEY, kept

UPSERT_CHANGE_TYPES = ("insert", "update")


def merge_catalog(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``catalog`` with the observed ``products`` upserted; no rows are deleted.

    Each product has its ``change`` type and, if it was observed, its ``captured_at``.
    """
    diff = compare_by_key(products, catalog, PRODUCT_KEY, PRODUCT_FIELDS)
    merged = diff.withColumn("current", coalesce("new", "old"))
    return merged.select(*PRODUCT_KEY, "current.*", "change", "captured_at")


def detect_catalog_changes(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``products`` that are new or differ from ``catalog``, with their changed fields."""
    diff = compare_by_key(products, catalog, PRODUCT_KEY, PRODUCT_FIELDS)
    field_names = array_join(
        changed_fields(col("new"), col("old"), PRODUCT_FIELDS), ","
    )
    return diff.filter(
        col("new").isNotNull() & col("change").isin(*UPSERT_CHANGE_TYPES)
    ).select(
        *PRODUCT_KEY,
        "new.*",
        "change",
        when(col("change") == "update", field_names).alias("changed_fields"),
        col("old.price_text").alias("old_price_text"),
    )


def plan_rollback(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return each product in either version with its ``previous`` fields and rollback ``action``.

    The action is ``removed``, ``reverted``, ``kept`` or, if missing from ``current``, ``restored``.
    """
    diff = compare_by_key(previous, current, PRODUCT_KEY, PRODUCT_FIELDS)
    action = (
        when(col("change") == "unseen", "removed")
        .when(col("change") == "update", "reverted")
        .when(col("change") == "insert", "restored")
        .otherwise("kept")
    )
    return diff.select(*PRODUCT_KEY, "new.*", action.alias("action"))


def rank_price_drops(changes: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the ``top_n`` relative price drops from ``detect_catalog_changes``, breaking ties by name."""
    old_price = col("old_price")
    new_price = col("new_price")
    drops = (
        changes.select(
            "model_name",
            amount(col("old_price_text")).alias("old_price"),
            amount(col("price_text")).alias("new_price"),
        )
        .filter(new_price < old_price)
        .withColumn("drop_share", (old_price - new_price) / old_price)
    )
    sort_order = [desc("drop_share"), "model_name"]
    top_drops = drops.orderBy(*sort_order).limit(top_n)
    return top_drops.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def find_stale_products(
    cards: DataFrame, catalog: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Return products that were never observed, or last observed at least ``days`` before ``as_of``."""
    records = union_all(
        kept(cards).select("model_name", "captured_at", lit(False).alias("stored")),
        catalog.select("model_name", lit(True).alias("stored")),
    )
    products = records.groupBy("model_name").agg(
        F.max("captured_at").alias("last_seen_at"),
        datediff(lit(as_of), F.max("captured_at").cast("date")).alias("days_unseen"),
        F.max("stored").alias("was_stored"),
    )
    return products.filter(col("days_unseen").isNull() | (col("days_unseen") >= days))


def detect_search_drift(search_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile the website's product table with its source catalog by product name."""
    search_stats = (
        search_products.dropna(subset=["product_title"])
        .groupBy(col("product_title").alias("name"))
        .agg(
            count("*").alias("n_products"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    catalog_prices = catalog.select(
        col("model_name").alias("name"),
        amount(col("price_text")).alias("catalog_price"),
        lit(True).alias("stored"),
    )
    price = col("catalog_price")
    status = (
        when(col("n_products").isNull(), "only_catalog")
        .when(col("stored").isNull(), "only_search")
        .when(price.isNull() | col("min_price").isNull(), "no_price")
        .when((col("min_price") == price) & (col("max_price") == price), "same")
        .otherwise("differs")
    )
    diff = search_stats.join(catalog_prices, "name", "full").withColumn(
        "status", status
    )
    return diff.drop("stored").fillna(0, ["n_products"])
