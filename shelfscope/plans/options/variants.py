"""Variant analytics: stockouts, price spreads and variant prediction from product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    length,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfscope.functions.prices import amount
from shelfscope.operators.word_model import with_label_probabilities
from shelfscope.plans.listings.names import (
    PRODUCT_DAY_KEY,
    VARIANT_PATTERNS,
    filter_dated_rows,
    suggests_variants,
)
from shelfscope.plans.options.panels import (
    get_latest_panels,
    explode_priced_options,
    read_panels,
)
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.sources.tables import CAPTURE_ORDER


def summarize_stockouts(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Summarize each variant's stockout frequency and duration over the days it was observed."""
    variant = regexp_replace("option_name", rf"\A\Q{profile.sold_out_prefix}\E", "")
    daily_status = (
        explode_priced_options(
            get_latest_panels(read_panels(screens, profile)), profile
        )
        .groupBy(*PRODUCT_DAY_KEY, variant.alias("variant"))
        .agg(min_by("sold_out", "option_no").alias("sold_out"))
    )
    # Encode one digit per observed day (1 = sold out), so the date range bounds the string length.
    sold_out_flags = sort_array(collect_list(struct("list_date", "sold_out")))[
        "sold_out"
    ]
    bitstring = array_join(sold_out_flags.cast("array<int>").cast("array<string>"), "")
    stock_history = daily_status.groupBy("product_name", "variant").agg(
        bitstring.alias("record")
    )
    metrics = {
        "days_seen": length("record"),
        "days_sold_out": regexp_count("record", lit("1")),
        "n_restocks": regexp_count("record", lit("10")),
        "longest_out": length(array_max(split("record", "0"))),
    }
    return stock_history.select(
        "product_name",
        "variant",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        col("record").endswith("1").alias("sold_out_now"),
    )


def compute_price_spread(
    listing: DataFrame, screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Compare the listed price with the cheapest in-stock variant per looked-up product and day."""
    needs_lookup = suggests_variants(col("product_name"))
    variant_prices = (
        explode_priced_options(
            get_latest_panels(read_panels(screens.filter(needs_lookup), profile)),
            profile,
        )
        .withColumn("price", amount(col("option_price")))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            count("*").alias("n_options"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min(when(~col("sold_out"), col("price"))).alias("min_available"),
            bool_and("sold_out").alias("all_sold_out"),
        )
    )
    listed_prices = (
        filter_dated_rows(listing)
        .filter(needs_lookup)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(min_by(amount(col("option_price")), "row_no").alias("listed_price"))
    )
    finding = (
        when(col("all_sold_out"), "sold_out")
        .when(col("listed_price").isNull() | col("min_available").isNull(), "unknown")
        .when(col("min_available") > col("listed_price"), "dearer")
        .otherwise("ok")
    )
    joined = variant_prices.join(listed_prices, list(PRODUCT_DAY_KEY))
    return joined.withColumn("finding", finding).drop("all_sold_out")


def compute_pattern_hit_counts(
    worklist: DataFrame, screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Count the lookups triggered by each name pattern and how many found multiple variants.

    A product is counted under every pattern its name matches, or under ``none`` if none match.
    """
    name = col("product_name")
    matches = [
        when(name.rlike(pattern), label) for label, pattern in VARIANT_PATTERNS.items()
    ]
    patterns = array_compact(array(*matches, when(~col("needs_lookup"), "none")))
    panels = get_latest_panels(read_panels(screens, profile))
    option_counts = panels.select(*PRODUCT_DAY_KEY, size("options").alias("n_options"))
    return (
        worklist.join(option_counts, list(PRODUCT_DAY_KEY), "left")
        .withColumn("pattern", explode(patterns))
        .groupBy("pattern")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_product_days"),
            count_if(col("n_options") > 0).alias("n_read"),
            count_if(col("n_options") > 1).alias("n_with_variants"),
        )
        .withColumn("variant_share", try_divide("n_with_variants", "n_read"))
    )


def build_variant_labels(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Label each name with ``has_variants``: whether its latest non-empty panel has multiple options."""
    panels = read_panels(screens.dropna(subset=["product_name"]), profile)
    panels = panels.select(
        "product_name", *CAPTURE_ORDER, size("options").alias("n_options")
    )
    sort_key = when(col("n_options") > 0, struct(*CAPTURE_ORDER))
    label = max_by(col("n_options") > 1, sort_key).alias("has_variants")
    return panels.groupBy("product_name").agg(label).dropna()


def score_names(
    names: DataFrame, model: DataFrame, held_out: bool = False
) -> DataFrame:
    """Add ``score``, the probability that each distinct ``product_name`` has multiple variants.

    With ``held_out``, ``names`` must be the model's training data from ``build_variant_labels``.
    """
    scored = with_label_probabilities(
        names, model, "product_name", "has_variants" if held_out else None
    )
    return scored.withColumn("score", zeroifnull(col("chances")["true"])).drop(
        "chances"
    )
