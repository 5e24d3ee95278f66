"""Price audit queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.plans.audit import jobs, offers, path_learning, verdicts, watchlist
from shelfscope.session import new_scratch_folder
from shelfscope.sources.tables import (
    OFFER_PAGES,
    REVIEW_ANSWERS,
    SELLER_RULES,
    SHEET_ROWS,
)


def watchlist_load(
    spark: SparkSession, data_dir: str, start_row: int = watchlist.FIRST_ROW
) -> DataFrame:
    """Load all watchlist tabs as typed rows with a validation status."""
    return watchlist.parse_watchlist(SHEET_ROWS.load(spark, data_dir), start_row)


def offer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller page's price text, shipping text and matching extraction rule."""
    parsed = offers.parse_offers(
        OFFER_PAGES.load(spark, data_dir), SELLER_RULES.load(spark, data_dir)
    )
    return parsed.select(
        "capture_id", "rule", "price_text", "shipping_text", "status"
    ).distinct()


def offer_landed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price with and without shipping for each successfully parsed seller page."""
    valid_offers = _load_priced_offers(spark, data_dir).filter(col("status") == "ok")
    price_columns = ["item_price", "shipping_fee", "fee_source", "landed_price"]
    return valid_offers.select("capture_id", "url", *price_columns).distinct()


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve manual review answers to one outcome per watchlist row."""
    return watchlist.resolve_review_answers(REVIEW_ANSWERS.load(spark, data_dir))


def price_audit(
    spark: SparkSession, data_dir: str, start_row: int = watchlist.FIRST_ROW
) -> DataFrame:
    """Run the full audit, including write-back, and return the result for each watchlist row."""
    tables = (SHEET_ROWS, OFFER_PAGES, SELLER_RULES, REVIEW_ANSWERS)
    paths = (table.path(data_dir) for table in tables)
    return jobs.audit_watchlist(
        spark, *paths, new_scratch_folder(spark, "price-audit"), start_row
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price mismatches pending manual review, in batches of ten."""
    return verdicts.build_review_batches(_run_audit(spark, data_dir))


def verified_price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit results as cell-level writes, for updating live spreadsheets instead of exports."""
    return verdicts.build_verified_price_writes(_run_audit(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how well each seller's current prices match the recorded prices."""
    return verdicts.score_sellers(
        watchlist_load(spark, data_dir), _load_latest_offers(spark, data_dir)
    )


def lowest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist product's cheapest current offer and saving over the recorded price."""
    rows = watchlist_load(spark, data_dir)
    return verdicts.find_cheapest_offers(rows, _load_latest_offers(spark, data_dir))


def offer_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations at which an offer's landed price changed."""
    return offers.detect_price_changes(
        offers.get_price_observations(_load_priced_offers(spark, data_dir))
    )


def seller_rule_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures per extraction rule to help detect seller layout changes."""
    return offers.compute_rule_health(_load_priced_offers(spark, data_dir))


def review_answer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manually corrected price against the page price at the time of correction."""
    return verdicts.check_corrections(
        watchlist_load(spark, data_dir),
        offers.get_price_observations(_load_priced_offers(spark, data_dir)),
        review_outcomes(spark, data_dir),
    )


def seller_path_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose extraction rules for sellers that have no rule or have changed their layout."""
    totals = path_learning.collect_known_totals(
        watchlist_load(spark, data_dir), review_outcomes(spark, data_dir)
    )
    return path_learning.learn_seller_paths(
        OFFER_PAGES.load(spark, data_dir), SELLER_RULES.load(spark, data_dir), totals
    )


def _run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.audit_prices(
        watchlist_load(spark, data_dir),
        _load_latest_offers(spark, data_dir),
        review_outcomes(spark, data_dir),
    )


def _load_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = SELLER_RULES.load(spark, data_dir)
    return offers.get_latest_offers(OFFER_PAGES.load(spark, data_dir), rules)


def _load_priced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = SELLER_RULES.load(spark, data_dir)
    return offers.parse_priced_offers(OFFER_PAGES.load(spark, data_dir), rules)
