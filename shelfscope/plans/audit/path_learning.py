"""Infer extraction rules for sellers whose pages fail to parse.

The watchlist records each offer's total including shipping. On a page that matches this total, a
price element and a shipping element sum to it. The path pair that matches on the most pages of a
seller becomes its proposed rule; unrelated prices and stale totals only add occasional false matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count_distinct,
    explode,
    length,
    size,
    struct,
    transform,
    when,
)

from shelfscope.functions.prices import amount, fee_source, shipping_fee
from shelfscope.functions.text import collapse_space
from shelfscope.operators.keyed import latest_per_key
from shelfscope.operators.markup import extract_html_paths
from shelfscope.operators.projection import with_columns_no_inline
from shelfscope.operators.skew import fits_broadcast, skew_join
from shelfscope.plans.audit.offers import get_latest_offers
from shelfscope.plans.audit.watchlist import WATCHLIST_KEY, filter_auditable_rows
from shelfscope.session import materialize


def collect_known_totals(watchlist: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the distinct recorded and manually corrected prices for each URL as ``total``."""
    rows = filter_auditable_rows(watchlist).join(outcomes, list(WATCHLIST_KEY), "left")
    totals = array_compact(array("recorded_price", col("price").try_cast("bigint")))
    return rows.select("url", explode(totals).alias("total")).distinct()


def learn_seller_paths(
    pages: DataFrame,
    rules: DataFrame,
    totals: DataFrame,
    min_agreeing: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Propose a ``price_path`` and ``shipping_path`` per seller whose latest pages fail to parse.

    ``reason`` is ``unsupported`` or ``redesigned``. ``n_pages`` counts the seller's failed pages
    with a price and a known total, and ``n_agreeing`` those where the paths match that total. A
    proposal is ``trusted`` if it meets both ``min_agreeing`` and ``min_share``. The thresholds can
    be low: many totals are stale, but incorrect paths rarely sum to a known total.
    """
    candidates = materialize(_extract_candidates(pages, rules))
    examples = materialize(
        skew_join(totals, candidates, ["url"], spread_by=["total"], how="inner")
    )
    seller_stats = examples.groupBy("seller").agg(
        F.min("reason").alias("reason"), count_distinct("url").alias("n_pages")
    )

    expected_fee = col("total") - col("price.value")
    path_scores = (
        examples.withColumn("price", explode("prices"))
        .withColumn(
            "fee", explode(F.filter("fees", lambda fee: fee["value"] == expected_fee))
        )
        .groupBy(
            "seller",
            col("price.path").alias("price_path"),
            col("fee.path").alias("shipping_path"),
        )
        .agg(count_distinct("url").alias("n_agreeing"))
        .withColumn("brevity", -length(concat("price_path", "shipping_path")))
    )
    rank_columns = ["n_agreeing", "brevity", "price_path", "shipping_path"]
    share = col("n_agreeing") / col("n_pages")
    return seller_stats.join(
        latest_per_key(path_scores, ["seller"], rank_columns), "seller"
    ).select(
        "seller",
        "reason",
        "price_path",
        "shipping_path",
        "n_pages",
        "n_agreeing",
        share.alias("agreeing_share"),
        ((col("n_agreeing") >= min_agreeing) & (share >= min_share)).alias("trusted"),
    )


def _extract_candidates(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Extract candidate ``prices`` and ``fees`` for each URL whose latest page fails to parse."""

    def parse_elements(parser: Callable[[Column], Column]) -> Column:
        values = transform(
            "elements",
            lambda e: struct(e.path, parser(collapse_space(e.text)).alias("value")),
        )
        return F.filter(values, lambda candidate: candidate["value"].isNotNull())

    def parse_explicit_fee(text: Column) -> Column:
        return when(fee_source(text) != "default", shipping_fee(text))

    reason = when(col("rule").isNull(), "unsupported").otherwise("redesigned")
    failed = get_latest_offers(pages, rules).filter(
        "status <> 'ok' AND seller IS NOT NULL"
    )
    failed = materialize(
        failed.select("capture_id", "url", "seller", reason.alias("reason"))
    )

    # Avoid shuffling page bodies: if the failed IDs are too large to broadcast, parse every page.
    bodies = pages.select("capture_id", "body")
    failed_ids = failed.select("capture_id")
    if fits_broadcast(failed_ids):
        bodies = bodies.join(broadcast(failed_ids), "capture_id", "left_semi")
    candidates = with_columns_no_inline(
        extract_html_paths(bodies),
        {"prices": parse_elements(amount), "fees": parse_elements(parse_explicit_fee)},
    )
    candidates = (
        candidates.drop("elements")
        .filter(size("prices") > 0)
        .dropDuplicates(["capture_id"])
    )
    return failed.join(candidates, "capture_id").drop("capture_id")
