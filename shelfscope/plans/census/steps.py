"""Parse and summarize the step results that app test runs write to their spreadsheet form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from shelfscope.functions.cells import column_number, format_flag

# Form layout: the result cell for each step, in execution order, and the pass/fail values.
FORM_TAB = "test"
FORM_ROW = 2
STEP_COLUMNS = {"login": "D", "service": "E", "category": "F", "collection": "G"}
PASSED, FAILED = "True", "False"

_STEP_FLAG_COLUMNS = [f"{step}_ok" for step in STEP_COLUMNS]


def get_latest_run_results(cell_writes: DataFrame) -> DataFrame:
    """Return one row per run with each step's latest result, or null if missing or unparseable."""
    column_numbers = [column_number(letters) for letters in STEP_COLUMNS.values()]
    writes = cell_writes.filter(
        (col("tab") == FORM_TAB)
        & (col("row_no") == FORM_ROW)
        & col("col_no").isin(column_numbers)
        & col("run_id").isNotNull()
    )
    value = col("cell_value")
    result = when(value == PASSED, True).when(value == FAILED, False)
    sort_key = struct("written_at", "write_id")
    runs = writes.groupBy("run_id").agg(
        F.min("written_at").alias("started_at"),
        *(
            max_by(result, when(col("col_no") == col_no, sort_key)).alias(flag)
            for flag, col_no in zip(_STEP_FLAG_COLUMNS, column_numbers)
        ),
    )
    return runs.withColumn("passed", _all_true(_STEP_FLAG_COLUMNS))


def format_run_results(runs: DataFrame) -> DataFrame:
    """Format the flags from ``get_latest_run_results`` as the form's pass/fail strings."""
    flags = [*_STEP_FLAG_COLUMNS, "passed"]
    return runs.withColumns(
        {flag: format_flag(col(flag), PASSED, FAILED) for flag in flags}
    )


def build_step_funnel(runs: DataFrame) -> DataFrame:
    """Count results per day and step, plus the runs that passed that step and all earlier ones."""
    steps = [
        struct(
            lit(step).alias("step"),
            col(_STEP_FLAG_COLUMNS[index]).alias("result"),
            _all_true(_STEP_FLAG_COLUMNS[: index + 1]).alias("through"),
        )
        for index, step in enumerate(STEP_COLUMNS)
    ]
    result = col("result")
    return (
        runs.select(col("started_at").cast("date").alias("day"), inline(array(*steps)))
        .groupBy("day", "step")
        .agg(
            count("*").alias("n_runs"),
            count_if(result).alias("n_true"),
            count_if(~result).alias("n_false"),
            count_if(result.isNull()).alias("n_unknown"),
            count_if("through").alias("n_through"),
        )
        .withColumn("through_share", col("n_through") / col("n_runs"))
    )


def find_false_successes(runs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return runs that reported a successful collection but have no complete session."""
    reported_successes = runs.filter("collection_ok").select("run_id")
    joined = reported_successes.join(
        sessions.withColumnRenamed("session_id", "run_id"), "run_id", "left"
    )
    shortfall = when(col("status") == "short", col("declared_total") - col("n_cards"))
    return joined.filter(~col("status").eqNullSafe("complete")).select(
        "run_id",
        coalesce("status", lit("no_screens")).alias("reason"),
        "declared_total",
        "n_cards",
        shortfall.alias("shortfall"),
    )


def _all_true(flags: list[str]) -> Column:
    return forall(array(*flags), lambda flag: flag.eqNullSafe(True))
