"""Extract prices and shipping fees from captured seller pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfscope.functions.html import ID_PATH
from shelfscope.functions.prices import amount, fee_source, shipping_fee
from shelfscope.functions.text import collapse_space, is_full_match
from shelfscope.operators.keyed import latest_per_key
from shelfscope.operators.markup import extract_html_texts
from shelfscope.operators.ordered import OrderedGroups
from shelfscope.operators.projection import with_columns_no_inline
from shelfscope.operators.skew import lookup_in_place
from shelfscope.sources.tables import CAPTURE_ORDER

# Fallback rule for the storefront shared by many small sellers.
STOREFRONT_RULE = "*"


def parse_offers(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``price_text``, ``shipping_text``, ``rule`` and ``status`` of each input page.

    The seller's own rule is used if there is one. Otherwise the storefront rule applies if the
    page header matches it, and the page is marked ``unsupported`` if not.
    """
    page_columns = [name for name in pages.columns if name != "body"]
    seller_rules = rules.select(
        "seller", struct("price_path", "shipping_path").alias("own")
    )
    storefront = (
        rules.filter(col("seller") == STOREFRONT_RULE).select(struct("*")).scalar()
    )
    pages_with_rules = lookup_in_place(
        pages, seller_rules, ["seller"], spread_by=["capture_id"]
    )
    has_rule = col("own").isNotNull()
    pages_with_rules = pages_with_rules.withColumn("storefront", storefront).select(
        *page_columns,
        "body",
        has_rule.alias("has_rule"),
        coalesce("own.price_path", "storefront.price_path").alias("price_path"),
        coalesce("own.shipping_path", "storefront.shipping_path").alias(
            "shipping_path"
        ),
        when(~has_rule, col("storefront.header_path")).alias("header_path"),
        "storefront.header_text",
    )
    texts = extract_html_texts(
        pages_with_rules,
        {"price": "price_path", "shipping": "shipping_path", "header": "header_path"},
    )
    texts = with_columns_no_inline(
        texts,
        {name: collapse_space(col(name)) for name in ("price", "shipping", "header")},
    )

    is_storefront = col("header") == col("header_text")
    rule = when(col("has_rule"), col("seller")).when(is_storefront, STOREFRONT_RULE)
    is_supported = col("rule").isNotNull()
    status = (
        when(~is_supported, "unsupported")
        .when(col("price").isNull() | col("shipping").isNull(), "missing_element")
        .otherwise("ok")
    )
    return texts.withColumn("rule", rule).select(
        *page_columns,
        "rule",
        when(is_supported, col("price")).alias("price_text"),
        when(is_supported, col("shipping")).alias("shipping_text"),
        status.alias("status"),
    )


def parse_priced_offers(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Run ``parse_offers`` and parse prices on ``ok`` pages; ``landed_price`` includes shipping."""
    is_ok = col("status") == "ok"
    shipping_text = col("shipping_text")
    price_columns = {
        "item_price": when(is_ok, amount(col("price_text"))),
        "shipping_fee": when(is_ok, shipping_fee(shipping_text)),
        "fee_source": when(is_ok, fee_source(shipping_text)),
    }
    offers = with_columns_no_inline(parse_offers(pages, rules), price_columns)
    landed_price = col("item_price") + col("shipping_fee")
    return offers.withColumn("landed_price", landed_price).drop(
        "price_text", "shipping_text"
    )


def get_latest_offers(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the latest ``parse_priced_offers`` row for each URL, even if parsing failed.

    Pages are parsed in the scan stage, so only narrow rows are sorted and shuffled.
    """
    return latest_per_key(parse_priced_offers(pages, rules), ["url"], CAPTURE_ORDER)


def find_invalid_paths(rules: DataFrame) -> DataFrame:
    """Return each unparseable ``path`` in the rules, with its ``seller`` and ``field``.

    An invalid path matches nothing on any page, which would otherwise look like a layout change.
    """
    paths = rules.unpivot(
        "seller", ["price_path", "shipping_path", "header_path"], "field", "path"
    )
    return paths.filter(~is_full_match(col("path"), f"(?Ud){ID_PATH.pattern}"))


def get_price_observations(offers: DataFrame) -> DataFrame:
    """Return the deduplicated captures that have a landed price."""
    priced_offers = offers.dropna(subset=["landed_price"])
    columns = ["url", *CAPTURE_ORDER, "item_price", "landed_price"]
    return priced_offers.select(*columns).distinct()


def detect_price_changes(observations: DataFrame) -> DataFrame:
    """Return the price observations whose landed price differs from the URL's previous one."""
    timelines = OrderedGroups(observations.drop("item_price"), ["url"], CAPTURE_ORDER)
    lagged = timelines.with_previous("before", struct("captured_at", "landed_price"))
    old_price = col("before.landed_price")
    new_price = col("landed_price")
    return lagged.filter(new_price != old_price).select(
        "capture_id",
        "url",
        col("before.captured_at").alias("previous_at"),
        col("captured_at").alias("changed_at"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        try_divide(new_price - old_price, old_price).alias("change_share"),
    )


def compute_rule_health(
    offers: DataFrame, window_days: int = 3, min_pages: int = 5
) -> DataFrame:
    """Count failed pages per rule and day, with rolling totals over the last ``window_days`` days.

    A rule is ``broken`` if the window has at least ``min_pages`` pages and more than half failed.
    """
    captures = offers.dropna(subset=["rule"]).select(
        "capture_id", "rule", col("captured_at").cast("date").alias("day"), "status"
    )
    daily_counts = (
        captures.distinct()
        .groupBy("rule", "day")
        .agg(
            count("*").alias("n_pages"),
            count_if(col("status") == "missing_element").alias("n_failed"),
        )
    )
    window = (
        Window.partitionBy("rule")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    recent_pages = F.sum("n_pages").over(window)
    recent_failed = F.sum("n_failed").over(window)
    return daily_counts.withColumns(
        {"recent_pages": recent_pages, "recent_failed": recent_failed}
    ).withColumns(
        {
            "failure_share": col("recent_failed") / col("recent_pages"),
            "broken": (col("recent_pages") >= min_pages)
            & (col("recent_failed") * 2 > col("recent_pages")),
        }
    )
