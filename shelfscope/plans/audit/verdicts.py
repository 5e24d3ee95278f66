"""Reconcile recorded prices with the prices on seller pages.

``latest_offers`` is always the output of ``get_latest_offers``: one row per URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    regexp_replace,
    row_number,
    struct,
    try_divide,
    when,
)

from shelfscope.functions.numbers import plain_decimal
from shelfscope.functions.text import empty_if_null
from shelfscope.operators.grids import build_column_writes
from shelfscope.operators.ordered import OrderedGroups, as_of_join
from shelfscope.operators.skew import skew_join
from shelfscope.plans.audit.watchlist import (
    WATCHLIST_KEY,
    TAB,
    VERIFIED_PRICE_COLUMN,
    filter_auditable_rows,
)
from shelfscope.session import materialize
from shelfscope.sources.tables import CAPTURE_ORDER

AUDIT_COLUMNS = (
    *WATCHLIST_KEY,
    "landed_price",
    "fee_source",
    "verified_price",
    "status",
)


def audit_prices(
    watchlist: DataFrame, latest_offers: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Audit each watchlist row against the latest capture of its URL.

    An exact match on the landed price is ``confirmed``. A mismatch takes the row's review outcome,
    and stays in ``review`` until it is resolved. A row that cannot be compared is marked
    ``no_capture``, ``unsupported`` or ``rejected``, with a ``reason``.
    """
    pages = latest_offers.select(
        "url", struct("status", "landed_price", "fee_source").alias("page")
    )
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("page").isNull(), "no_capture")
        .when(col("page.status") != "ok", col("page.status"))
        .when(col("page.landed_price").isNull(), "unreadable_price")
    )
    joined = (
        skew_join(watchlist, pages, ["url"], spread_by=WATCHLIST_KEY)
        .withColumn("reason", reason)
        .join(
            outcomes.select(*WATCHLIST_KEY, "outcome", "price"),
            list(WATCHLIST_KEY),
            "left",
        )
    )

    is_comparable = col("reason").isNull()
    is_match = col("page.landed_price") == col("recorded_price")
    status = (
        when(col("reason").isin("no_capture", "unsupported"), col("reason"))
        .when(~is_comparable, "rejected")
        .when(is_match, "confirmed")
        .otherwise(coalesce("outcome", lit("review")))
    )
    verified_price = when(is_match, col("recorded_price").cast("double")).otherwise(
        col("price")
    )
    return joined.select(
        *WATCHLIST_KEY,
        "title",
        "url",
        "recorded_price",
        when(is_comparable, col("page.landed_price")).alias("landed_price"),
        when(is_comparable, col("page.fee_source")).alias("fee_source"),
        when(is_comparable, verified_price).alias("verified_price"),
        status.alias("status"),
        "reason",
    )


def build_verified_price_writes(audit: DataFrame) -> DataFrame:
    """Build cell writes for resolved rows: the verified price, or an empty string if blanked."""
    resolved = audit.filter(col("status").isin("confirmed", "corrected", "blanked"))
    price_text = regexp_replace(plain_decimal(col("verified_price")), r"\.0\z", "")
    return build_column_writes(
        resolved, TAB, VERIFIED_PRICE_COLUMN, empty_if_null(price_text)
    )


def build_review_batches(audit: DataFrame, batch_size: int = 10) -> DataFrame:
    """Return rows pending review with their price ``gap``, in batches of ``batch_size`` per workbook."""
    display_columns = ["title", "url", "recorded_price", "landed_price"]
    pending = audit.filter(col("status") == "review").select(
        *WATCHLIST_KEY, *display_columns
    )
    by_workbook = OrderedGroups(pending, ["book_id"], ["row_no"])
    return by_workbook.with_batch_number("batch_no", batch_size).select(
        *WATCHLIST_KEY,
        col("batch_no").cast("int"),
        *display_columns,
        (col("landed_price") - col("recorded_price")).alias("gap"),
    )


def score_sellers(watchlist: DataFrame, latest_offers: DataFrame) -> DataFrame:
    """Aggregate the differences between latest landed prices and recorded prices by seller."""
    pages = latest_offers.select("url", "seller", "landed_price")
    joined = skew_join(
        filter_auditable_rows(watchlist),
        pages,
        ["url"],
        spread_by=WATCHLIST_KEY,
        how="inner",
    )
    gap = col("landed_price") - col("recorded_price")
    return joined.groupBy(empty_if_null(col("seller")).alias("seller")).agg(
        count("*").alias("n_rows"),
        count_if(gap.isNull()).alias("n_unreadable"),
        count_if(gap == 0).alias("n_confirmed"),
        count_if(gap > 0).alias("n_dearer"),
        count_if(gap < 0).alias("n_cheaper"),
        try_divide(count_if(gap == 0), count(gap)).alias("confirmed_share"),
        avg(gap).alias("mean_gap"),
    )


def find_cheapest_offers(watchlist: DataFrame, latest_offers: DataFrame) -> DataFrame:
    """Compare each title's two cheapest current offers with its lowest recorded price."""
    recorded_prices = (
        filter_auditable_rows(watchlist)
        .filter(col("title") != "")
        .groupBy("title", "url")
        .agg(F.min("recorded_price").alias("recorded_price"))
    )
    pages = latest_offers.select("url", "landed_price")
    priced_offers = materialize(
        skew_join(recorded_prices, pages, ["url"], spread_by=["title"])
    )
    title_stats = priced_offers.groupBy("title").agg(
        count("landed_price").alias("n_offers"),
        F.min("recorded_price").alias("recorded_low"),
    )

    # Spark also applies the rank filter before the shuffle, so each task emits at most two rows per title.
    price_rank = row_number().over(
        Window.partitionBy("title").orderBy("landed_price", "url")
    )
    cheapest_offers = (
        priced_offers.dropna(subset=["landed_price"])
        .withColumn("place", price_rank)
        .filter(col("place") <= 2)
        .groupBy("title")
        .agg(
            min_by("url", "place").alias("best_url"),
            F.min("landed_price").alias("best_price"),
            F.max(when(col("place") == 2, col("landed_price"))).alias("next_price"),
        )
    )
    return cheapest_offers.join(title_stats, "title").select(
        "title",
        "n_offers",
        "best_url",
        "best_price",
        "next_price",
        "recorded_low",
        (col("recorded_low") - col("best_price")).alias("saving"),
    )


def check_corrections(
    watchlist: DataFrame, observations: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compare each corrected price with the latest price observation as of ``answered_at``."""
    corrections = (
        outcomes.filter(col("outcome") == "corrected")
        .join(filter_auditable_rows(watchlist), list(WATCHLIST_KEY))
        .select(
            *WATCHLIST_KEY, "url", "answered_at", col("price").alias("answer_price")
        )
    )
    joined = as_of_join(
        corrections, observations, ["url"], "answered_at", CAPTURE_ORDER
    )
    finding = (
        when(col("capture_id").isNull(), "no_page")
        .when(col("answer_price") == col("landed_price"), "agrees")
        .when(col("answer_price") == col("item_price"), "shipping_omitted")
        .otherwise("differs")
    )
    return joined.select(
        *WATCHLIST_KEY,
        "answer_price",
        "capture_id",
        "landed_price",
        finding.alias("finding"),
    )
