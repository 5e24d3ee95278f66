"""Aggregate cards per scrolling session and reconcile them with the app's declared totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    when,
)

from shelfscope.functions.cells import format_flag
from shelfscope.functions.text import empty_if_null
from shelfscope.operators.keyed import first_per_key
from shelfscope.operators.ordered import OrderedGroups
from shelfscope.operators.skew import skew_join, measured_lookup
from shelfscope.plans.census.sightings import department, filter_valid_cards
from shelfscope.session import materialize

CARD_KEY = ("session_id", "title", "price_text")
SCROLL_ORDER = ("seq", "card_pos")
FACT_KEY = (*CARD_KEY, "seq")

_SCREEN_COLUMNS = ("seq", "captured_at", "category", "well_formed", "total")


def build_session_facts(cards: DataFrame) -> DataFrame:
    """Return one row per screen (with ``seq``) and one per card (with ``title``, if valid).

    After deduplicating on ``FACT_KEY``, a single aggregation can count both screens and cards.
    """
    # Explode each screen's first row into both a screen record and a card record.
    screen_flags = when(col("card_pos") > 1, lit([False])).otherwise(lit([True, False]))
    is_screen = col("is_screen")
    return cards.withColumn("is_screen", explode(screen_flags)).select(
        "session_id",
        *(when(~is_screen, col(name)).alias(name) for name in ("title", "price_text")),
        *(when(is_screen, col(name)).alias(name) for name in _SCREEN_COLUMNS),
    )


def summarize_sessions(distinct_facts: DataFrame) -> DataFrame:
    """Return each session's category, start time, screen/card counts and latest declared total."""
    return distinct_facts.groupBy("session_id").agg(
        min_by("category", "seq").alias("category"),
        min_by("captured_at", "seq").alias("started_at"),
        F.max("seq").alias("last_seq"),
        count("seq").alias("n_screens"),
        count_if(~col("well_formed")).alias("n_malformed"),
        max_by("total", when(col("total").isNotNull(), col("seq"))).alias(
            "declared_total"
        ),
        count("title").alias("n_cards"),
    )


def coverage(cards: DataFrame) -> DataFrame:
    """Return one row per session with a ``status`` of ``complete``, ``short`` or ``no_total``."""
    status = (
        when(col("declared_total").isNull(), "no_total")
        .when(col("n_cards") >= col("declared_total"), "complete")
        .otherwise("short")
    )
    sessions = summarize_sessions(build_session_facts(cards).distinct())
    return sessions.drop("last_seq").withColumn("status", status)


def get_collected_cards(cards: DataFrame, sessions: DataFrame) -> DataFrame:
    """Number each session's distinct cards in first-seen order, capped at its declared total."""
    valid_cards = filter_valid_cards(cards).select(
        *CARD_KEY, *SCROLL_ORDER, "has_badge", "category"
    )
    deduplicated = first_per_key(valid_cards, CARD_KEY, SCROLL_ORDER)
    totals = sessions.filter(col("declared_total") > 0).select(
        "session_id", "declared_total"
    )
    numbered = OrderedGroups(
        deduplicated, ["session_id"], SCROLL_ORDER
    ).with_row_number("card_no")
    numbered = measured_lookup(
        numbered, totals, ["session_id"], SCROLL_ORDER, how="inner"
    )
    return numbered.filter(col("card_no") <= col("declared_total")).select(
        "session_id",
        col("card_no").cast("int"),
        "title",
        "price_text",
        format_flag(col("has_badge"), "Yes", "No").alias("badge"),
        "category",
    )


def rollup_badge_counts(census: DataFrame) -> DataFrame:
    """Roll up ``get_collected_cards`` counts and badge share by category, department and overall."""
    category = empty_if_null(col("category"))
    cards = census.withColumns(
        {"category": category, "department": department(category)}
    )
    rollup = cards.rollup("department", "category").agg(
        count("*").alias("n_cards"),
        count_distinct("session_id").alias("n_sessions"),
        count_distinct("title").alias("n_titles"),
        (count_if(col("badge") == "Yes") / count("*")).alias("badge_share"),
    )
    level = (
        when(col("department").isNull(), "all")
        .when(col("category").isNull(), "department")
        .otherwise("category")
    )
    name = coalesce("category", "department", lit(""))
    return rollup.select(level.alias("level"), name.alias("name"), *rollup.columns[2:])


def detect_assortment_changes(cards: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find titles added, removed or repriced between a category's consecutive complete sessions."""
    valid_cards = filter_valid_cards(cards).select(*CARD_KEY, *SCROLL_ORDER)
    prices = materialize(
        first_per_key(valid_cards, ["session_id", "title"], SCROLL_ORDER)
    )

    # A session appears in up to two pairs: once as the later session and once as the earlier one.
    pair_members = _pair_consecutive_sessions(sessions).withColumn(
        "session_id", explode(array("later", "earlier"))
    )
    is_later = col("session_id") == col("later")
    price_comparison = (
        skew_join(prices, pair_members, ["session_id"], SCROLL_ORDER, how="inner")
        .groupBy("later", "title", "earlier", "category")
        .agg(
            F.max(when(~is_later, col("price_text"))).alias("old_price_text"),
            F.max(when(is_later, col("price_text"))).alias("new_price_text"),
        )
    )
    old_price = col("old_price_text")
    new_price = col("new_price_text")
    change = (
        when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .otherwise("repriced")
    )
    return price_comparison.filter(~old_price.eqNullSafe(new_price)).select(
        col("later").alias("session_id"),
        "title",
        col("earlier").alias("previous_session_id"),
        "category",
        change.alias("change"),
        old_price,
        new_price,
    )


def _pair_consecutive_sessions(sessions: DataFrame) -> DataFrame:
    """Pair each complete session (``later``) with its category's previous one (``earlier``)."""
    complete = sessions.filter(
        (col("status") == "complete") & col("category").isNotNull()
    )
    start_times = complete.select("session_id", "category", "started_at")
    ordered_sessions = OrderedGroups(
        start_times, ["category"], ["started_at", "session_id"]
    )
    pairs = ordered_sessions.with_previous("earlier", col("session_id"))
    return pairs.dropna(subset=["earlier"]).select(
        col("session_id").alias("later"), "earlier", "category"
    )
