"""Jobs that populate the option table and its outbox, and train the variant model."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from shelfscope.operators.keyed import union_all
from shelfscope.operators.skew import get_shuffle_partitions
from shelfscope.operators.word_model import count_words
from shelfscope.plans.intake import sheets
from shelfscope.plans.listings.names import is_plain_product, build_plain_product_rows
from shelfscope.plans.options import expansion, panels, variants
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.session import materialize, run_concurrently
from shelfscope.sources.outputs import (
    DailyTable,
    VersionedTable,
    content_digest,
    publish,
)
from shelfscope.sources.tables import (
    DAILY_LISTING,
    LISTING_ROW_SCHEMA,
    OPTION_SCREENS,
    SHEET_ROWS,
)

log = logging.getLogger(__name__)


def option_table(spark: SparkSession, output_path: str) -> DailyTable:
    """Return the option table that these jobs maintain under ``output_path``."""
    return DailyTable(spark, f"{output_path}/options", LISTING_ROW_SCHEMA)


def imported_listing_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the table of listing rows imported by each ``expand_listing_sheets`` run."""
    schema = f"{DAILY_LISTING.schema}, book_id bigint, sheet_row bigint"
    return VersionedTable(spark, f"{output_path}/listing", schema)


def expand_day(
    spark: SparkSession,
    listing_path: str,
    screens_path: str,
    output_path: str,
    as_of: date,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Expand the listing for ``as_of`` and append it to the option table.

    Under ``output_path``, writes unparseable dumps to ``malformed_dumps/<day>``, failed lookups
    to ``rejected_rows/<day>`` and backend request bodies to ``outbox/<day>``. These outputs are
    overwritten and the append runs last, so an interrupted run is safe to retry. Returns the
    appended rows.
    """
    listing, screens = _read_daily_inputs(spark, listing_path, screens_path, as_of)
    dumps = materialize(panels.parse_dumps(screens, profile))
    option_panels = panels.extract_panels(dumps, profile)
    outcomes = materialize(
        expansion.resolve_product_outcomes(listing, option_panels, profile)
    )
    rows = materialize(expansion.expand_listing_rows(listing, outcomes))

    rejected = expansion.rejected_rows(listing, outcomes)
    run_concurrently(
        spark,
        lambda: publish(
            panels.malformed_dumps(dumps), f"{output_path}/malformed_dumps/{as_of}"
        ),
        lambda: publish(rejected, f"{output_path}/rejected_rows/{as_of}"),
        lambda: _write_outbox(rows, output_path, as_of),
    )
    option_table(spark, output_path).append(rows)
    return rows


def rebuild_outbox(
    spark: SparkSession,
    listing_path: str,
    screens_path: str,
    output_path: str,
    as_of: date,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Write a day's request bodies to ``outbox/<day>`` without modifying the option table.

    No requests are sent. Returns the written outbox rows.
    """
    listing, screens = _read_daily_inputs(spark, listing_path, screens_path, as_of)
    outcomes = _resolve_outcomes(listing, screens, profile)
    return _write_outbox(
        expansion.expand_listing_rows(listing, outcomes), output_path, as_of
    )


def backfill_options(
    spark: SparkSession,
    listing_path: str,
    screens_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Backfill the option table for every listing date and return a daily progress report.

    All days are expanded in one pass. A day is atomically replaced with a new version only if its
    rows differ from those in the table, so retries neither duplicate nor lose data and later runs
    pick up late-arriving rows and panels. Failed lookups are written to ``rejected_rows/backfill``.
    """
    listing = DAILY_LISTING.read(spark, listing_path)
    screens = OPTION_SCREENS.read(spark, screens_path)
    # Plain products need no panel, so they bypass the joins.
    plain_rows = materialize(
        build_plain_product_rows(listing, profile, ranged=True).drop("row_no")
    )
    non_plain_rows = materialize(listing.filter(~is_plain_product(col("product_name"))))
    outcomes = materialize(_resolve_outcomes(non_plain_rows, screens, profile))
    publish(
        expansion.rejected_rows(non_plain_rows, outcomes),
        f"{output_path}/rejected_rows/backfill",
    )
    # Repeated options compress so well that partitions sized by shuffle bytes would hold too many rows.
    expanded_rows = materialize(
        expansion.expand_listing_rows(non_plain_rows, outcomes)
        .repartitionByRange(
            get_shuffle_partitions(non_plain_rows), "list_date", "row_no"
        )
        .drop("row_no", "option_no")
    )

    table = option_table(spark, output_path)
    table.replace_days(union_all(plain_rows, expanded_rows), ranged=True)
    plain_outcomes = plain_rows.select(
        "list_date", lit(1).alias("n_rows"), lit("plain").alias("outcome")
    )
    return expansion.summarize_daily_progress(
        union_all(outcomes, plain_outcomes), table.read()
    )


def expand_listing_sheets(
    spark: SparkSession,
    sheets_path: str,
    listing_path: str,
    screens_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Import the listing sheets of any number of workbooks and expand them into the option table.

    Valid rows are numbered after the stored listing and earlier imports, then appended to
    ``listing`` under ``output_path``, which holds only imported rows. Their option rows are
    appended to ``options``. ``outbox``, ``invalid_sheet_rows`` and ``rejected_rows`` get one
    directory per import. Imports are identified by a content hash of their rows, so reruns are
    idempotent: nothing is appended or renumbered.

    Returns the outcome of each imported row, with its workbook and ``sheet_row``.
    """
    rows = materialize(sheets.parse_listing_rows(SHEET_ROWS.read(spark, sheets_path)))
    valid = rows.filter(col("status") == "ok").drop("status")
    import_id = f"import-{valid.agg(content_digest(valid.columns)).first()[0]}"
    base_listing = DAILY_LISTING.read(spark, listing_path)
    import_table = imported_listing_table(spark, output_path)

    def read_full_listing() -> DataFrame:
        return base_listing.union(import_table.read_all().select(*base_listing.columns))

    if (version := import_table.labelled(import_id)) is None:
        last_row_no = read_full_listing().agg(zeroifnull(F.max("row_no"))).first()[0]
        version = import_table.publish(
            sheets.assign_row_numbers(last_row_no, valid), import_id
        )
    imported = import_table.read(version)

    date_filter = col("list_date").isin(
        [day for (day,) in imported[["list_date"]].distinct().collect()]
    )
    screens = OPTION_SCREENS.read(spark, screens_path).filter(date_filter)
    outcomes = _resolve_outcomes(
        read_full_listing().filter(date_filter), screens, profile
    )
    results = materialize(
        expansion.expand_rows_with_outcomes(imported, outcomes, "book_id", "sheet_row")
    )

    has_options = col("outcome").isin("plain", "expanded")
    invalid = rows.filter(col("status") != "ok").withColumnRenamed("status", "reason")
    rejected = results.filter(~has_options).selectExpr(
        "row_no",
        "book_id",
        "sheet_row",
        "list_date",
        "product_name",
        "outcome AS reason",
    )
    options = results.filter(has_options)
    run_concurrently(
        spark,
        lambda: publish(invalid, f"{output_path}/invalid_sheet_rows/{import_id}"),
        lambda: publish(rejected, f"{output_path}/rejected_rows/{import_id}"),
        lambda: publish(
            expansion.build_payloads(options), f"{output_path}/outbox/{import_id}"
        ),
        lambda: option_table(spark, output_path).append(options, label=import_id),
    )
    return results


def train_variant_model(
    spark: SparkSession,
    screens_path: str,
    output_path: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Train a model on past lookups to predict which product names have multiple variants.

    Under ``output_path``, writes the word counts used by ``variants.score_names`` to ``model``
    and the held-out ROC AUC to ``quality``. Returns each name's held-out score.
    """
    names = materialize(
        variants.build_variant_labels(OPTION_SCREENS.read(spark, screens_path), profile)
    )
    model = publish(
        count_words(names, "product_name", "has_variants"), f"{output_path}/model"
    )
    scored = materialize(variants.score_names(names, model, held_out=True))

    labelled = scored.withColumn("label", col("has_variants").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    log.info("variant model: held-out ROC area %.3f", roc_auc)
    metrics = scored.agg(count("*").alias("n_names"), lit(roc_auc).alias("roc_area"))
    publish(metrics, f"{output_path}/quality", "json")
    return scored


def _resolve_outcomes(
    listing: DataFrame, screens: DataFrame, profile: SiteProfile
) -> DataFrame:
    return expansion.resolve_product_outcomes(
        listing, panels.read_panels(screens, profile), profile
    )


def _read_daily_inputs(
    spark: SparkSession, listing_path: str, screens_path: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    date_filter = col("list_date") == as_of
    return (
        DAILY_LISTING.read(spark, listing_path).filter(date_filter),
        OPTION_SCREENS.read(spark, screens_path).filter(date_filter),
    )


def _write_outbox(rows: DataFrame, output_path: str, as_of: date) -> DataFrame:
    return publish(
        expansion.build_payloads(rows).drop("list_date"),
        f"{output_path}/outbox/{as_of}",
    )
