"""Match card titles to the daily listing and classify them by department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, min_by, struct, when

from shelfscope.functions.prices import amount
from shelfscope.operators.similarity import similarity_join
from shelfscope.operators.skew import skew_join
from shelfscope.operators.word_model import most_likely_label, with_label_probabilities
from shelfscope.plans.census.sightings import department, filter_valid_cards
from shelfscope.session import materialize


def check_app_prices(cards: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare each day's distinct card prices with the first listing row for that day and name."""
    day = col("captured_at").cast("date").alias("day")
    app_prices = materialize(
        filter_valid_cards(cards).select(day, "title", "price_text").distinct()
    )
    listed_prices = (
        listing.select(
            col("list_date").alias("day"),
            col("product_name").alias("title"),
            "row_no",
            amount(col("option_price")).alias("price"),
        )
        .groupBy("day", "title")
        .agg(
            min_by("price", "row_no").alias("listed_price"),
            lit(True).alias("is_listed"),
        )
    )
    joined = skew_join(
        app_prices, listed_prices, ["day", "title"], spread_by=["price_text"]
    )
    joined = joined.withColumn("app_price", amount(col("price_text")))
    finding = (
        when(col("is_listed").isNull(), "not_listed")
        .when(col("app_price") == col("listed_price"), "same")
        .when(col("app_price") != col("listed_price"), "differs")
        .otherwise("unreadable")
    )
    return joined.select(
        *app_prices.columns, "app_price", "listed_price", finding.alias("finding")
    )


def suggest_names(
    cards: DataFrame, listing: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Return similar product names for each title that has no exact match in the listing."""
    names = listing.select(col("product_name").alias("title")).dropna().distinct()
    unmatched = (
        filter_valid_cards(cards)
        .select("title")
        .distinct()
        .join(names, "title", "left_anti")
    )
    return similarity_join(unmatched, names, threshold).toDF(
        "title", "product_name", "similarity"
    )


def build_department_labels(cards: DataFrame) -> DataFrame:
    """Label each title with its top ``department`` by session count; break ties alphabetically."""
    categorized = filter_valid_cards(cards).filter(
        (col("title") != "") & col("category").isNotNull()
    )
    session_counts = categorized.groupBy(
        "title", department(col("category")).alias("department")
    ).agg(count_distinct("session_id").alias("n_sessions"))
    sort_key = struct(-col("n_sessions"), "department")
    return session_counts.groupBy("title").agg(
        min_by("department", sort_key).alias("department")
    )


def classify_titles(
    titles: DataFrame, model: DataFrame, held_out: bool = False
) -> DataFrame:
    """Add the ``predicted`` department for each distinct ``title``.

    If ``held_out`` is set, ``titles`` must be the training data from ``build_department_labels``.
    """
    scored = with_label_probabilities(
        titles, model, "title", "department" if held_out else None
    )
    return scored.withColumn("predicted", most_likely_label(col("chances"))).drop(
        "chances"
    )
