"""Jobs that report on app test runs and train the department model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from shelfscope.operators.word_model import count_words
from shelfscope.plans.census import sessions, sightings, steps, titles
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.session import materialize, run_concurrently
from shelfscope.sources.outputs import publish
from shelfscope.sources.tables import CARD_SCREENS, CELL_WRITES


def take_census(
    spark: SparkSession,
    dumps_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Publish and return each session's distinct cards, capped at its declared total.

    Overwrites three outputs under ``output_path``: ``report`` (the cards as CSV), ``coverage``
    (collected and declared counts per session) and ``rejects`` (records that failed to parse).
    """
    cards = materialize(
        sightings.read_cards(CARD_SCREENS.read(spark, dumps_path), profile)
    )
    coverage, _ = run_concurrently(
        spark,
        lambda: publish(sessions.coverage(cards), f"{output_path}/coverage"),
        lambda: publish(sightings.rejected(cards), f"{output_path}/rejects"),
    )
    census = materialize(sessions.get_collected_cards(cards, coverage))

    report = census.sortWithinPartitions("session_id", "card_no").drop("card_no")
    report = report.withColumnsRenamed({"session_id": "session", "price_text": "price"})
    publish(report, f"{output_path}/report", "csv")
    return census


def report_test_runs(
    spark: SparkSession, writes_path: str, output_path: str
) -> DataFrame:
    """Overwrite the CSV ``report`` under ``output_path`` with one row per run; return the runs."""
    runs = materialize(
        steps.get_latest_run_results(CELL_WRITES.read(spark, writes_path))
    )
    publish(steps.format_run_results(runs), f"{output_path}/report", "csv")
    return runs


def train_department_model(
    spark: SparkSession,
    dumps_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Train a department classifier on card titles and flag likely miscategorized titles.

    Writes ``model`` (the word counts used by ``titles.classify_titles``) and ``quality`` (held-out
    accuracy) under ``output_path``. Returns each title's held-out prediction.
    """
    cards = sightings.read_cards(CARD_SCREENS.read(spark, dumps_path), profile)
    labelled = materialize(titles.build_department_labels(cards))
    model = publish(
        count_words(labelled, "title", "department"), f"{output_path}/model"
    )
    predictions = titles.classify_titles(labelled, model, held_out=True)
    predictions = materialize(
        predictions.withColumn("misplaced", col("predicted") != col("department"))
    )

    accuracy = try_divide(count_if(~col("misplaced")), count("*"))
    quality = predictions.agg(count("*").alias("n_titles"), accuracy.alias("accuracy"))
    publish(quality, f"{output_path}/quality", "json")
    return predictions
