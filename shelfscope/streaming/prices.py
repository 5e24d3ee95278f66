"""Monitor a stream of seller pages for prices that differ from the recorded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct

from shelfscope.operators.skew import SaltedGroups, fits_broadcast
from shelfscope.plans.audit.offers import parse_priced_offers
from shelfscope.plans.audit.watchlist import (
    WATCHLIST_KEY,
    filter_auditable_rows,
    parse_watchlist,
)
from shelfscope.session import materialize_as_table, work_tables
from shelfscope.sources.outputs import KeyedTable
from shelfscope.sources.tables import (
    CAPTURE_ORDER,
    OFFER_PAGES,
    SELLER_RULES,
    SHEET_ROWS,
)
from shelfscope.streaming.runner import run_stream


def alert_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the alert state table for all watchlist rows priced by ``follow_offer_prices``."""
    schema = (
        "book_id bigint, row_no bigint, recorded_price bigint, capture_id bigint, "
        "landed_price bigint, lowest_price bigint, is_open boolean"
    )
    return KeyedTable(spark, f"{output_path}/alerts", schema, WATCHLIST_KEY)


def follow_offer_prices(
    spark: SparkSession,
    pages_path: str,
    rules_path: str,
    sheets_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Open, update and close ``alerts`` under ``output_path``, and return the open ones.

    A watchlist row has an open alert while the landed price on the latest parseable page for its
    URL differs from the recorded price. Streaming state is one row per URL. The watchlist is read
    once at startup and is not shuffled when a batch is small enough to broadcast.
    """
    watchlist = filter_auditable_rows(
        parse_watchlist(SHEET_ROWS.read(spark, sheets_path))
    ).drop("title")
    watchlist = materialize_as_table(watchlist)
    url_groups = SaltedGroups(watchlist, ["url"], spread_by=WATCHLIST_KEY)
    urls = materialize_as_table(url_groups.agg())
    pages = OFFER_PAGES.stream(spark, pages_path, files_per_batch)
    latest = max_by(struct("capture_id", "landed_price"), struct(*CAPTURE_ORDER))
    prices = (
        parse_priced_offers(pages, SELLER_RULES.read(spark, rules_path))
        .dropna(subset=["landed_price"])
        .groupBy("url")
        .agg(latest.alias("latest"), F.min("landed_price").alias("lowest_price"))
        .select("url", "latest.*", "lowest_price")
    )
    alerts = alert_table(spark, output_path)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if fits_broadcast(batch_df):
            joined = watchlist.join(broadcast(batch_df), "url")
        else:
            joined = url_groups.attach(urls.join(batch_df, "url"))
        price_differs = col("landed_price") != col("recorded_price")
        with work_tables(spark) as materialize:
            alerts.upsert(
                materialize(joined.drop("url").withColumn("is_open", price_differs))
            )

    run_stream(prices, write_batch, output_path, poll_seconds)
    return alerts.read().filter("is_open").drop("is_open")
