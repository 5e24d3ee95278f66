"""Track scrolling sessions from a stream of screen captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfscope.plans.census import sessions, sightings
from shelfscope.plans.census.sessions import CARD_KEY, FACT_KEY
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.sources.outputs import KeyedTable, VersionedTable
from shelfscope.sources.tables import CARD_SCREENS
from shelfscope.streaming.runner import deduplicate_stream, run_stream


def card_log(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the log of cards first seen in each batch of ``follow_new_cards``."""
    schema = "session_id bigint, title string, price_text string, has_badge boolean, category string"
    return VersionedTable(spark, f"{output_path}/cards", schema)


def progress_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of per-session counts maintained by ``follow_census_progress``."""
    schema = (
        "session_id bigint, last_seq bigint, declared_total bigint, n_cards bigint, "
        "percent_done double"
    )
    return KeyedTable(spark, f"{output_path}/progress", schema, ["session_id"])


def follow_new_cards(
    spark: SparkSession,
    dumps_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Deduplicate cards per session and append new ones to ``cards`` under ``output_path``.

    Returns all cards logged so far.
    """
    cards = sightings.read_cards(
        CARD_SCREENS.stream(spark, dumps_path, files_per_batch), profile
    )
    valid_df = sightings.filter_valid_cards(cards).select(
        *CARD_KEY, "has_badge", "category"
    )
    log = card_log(spark, output_path)
    run_stream(
        deduplicate_stream(valid_df, CARD_KEY),
        log.publish_batch,
        output_path,
        poll_seconds,
    )
    return log.read_all().drop("version")


def follow_census_progress(
    spark: SparkSession,
    dumps_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Upsert each session's collected and declared counts into ``progress`` under ``output_path``.

    Each batch writes only the sessions it updates. Returns the full table.
    """
    cards = sightings.read_cards(
        CARD_SCREENS.stream(spark, dumps_path, files_per_batch), profile
    )
    facts = deduplicate_stream(sessions.build_session_facts(cards), FACT_KEY)
    collected = col("n_cards")
    declared = col("declared_total")
    percent = when(collected >= declared, 100.0).otherwise(100 * collected / declared)
    progress = sessions.summarize_sessions(facts).select(
        "session_id", "last_seq", declared, collected, percent.alias("percent_done")
    )
    table = progress_table(spark, output_path)
    run_stream(
        progress, lambda batch_df, _: table.upsert(batch_df), output_path, poll_seconds
    )
    return table.read()
