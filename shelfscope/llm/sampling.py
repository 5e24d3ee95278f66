"""Size-bounded sampling of training data for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from shelfscope.session import materialize_as_table

# Hold out a quarter of the examples even on small inputs, to calibrate the fitted model.
_MAX_SAMPLE_RATE = 0.75


def sample_training_texts(
    examples: DataFrame, max_chars: int, among: DataFrame | None = None
) -> DataFrame:
    """Deterministically sample distinct whole texts from ``(model, text)`` rows.

    The ``max_chars`` budget is split evenly across models. Each gets at least one text and exceeds
    its budget by at most one text. Sampling is by text hash, so duplicates are included or excluded
    together. If ``among`` is given, the examples are first semi-joined to it on all its columns.
    """
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / (1 << 53)
    # Compute these before the join, so that only sampled texts pass through it.
    examples = examples.withColumns({"draw": sample_key, "size": length("text") + 1})
    if among is not None:
        examples = examples.join(among, among.columns, "left_semi")
    model_stats = examples.groupBy("model").agg(F.sum("size"), F.min("draw")).collect()
    char_budget = max_chars / max(len(model_stats), 1)
    rates = {
        name: max(min(char_budget / size, _MAX_SAMPLE_RATE), min_key)
        for name, size, min_key in model_stats
    }

    rate_map = map_from_arrays(lit([*rates]), lit([*rates.values()])).cast(
        "map<string, double>"
    )
    sampled = examples.filter(col("draw") <= rate_map[col("model")])
    sampled = sampled.select("model", "text", "draw").distinct()
    preceding_rows = (
        Window.partitionBy("model")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sampled = sampled.withColumn(
        "chars_before", zeroifnull(F.sum(length("text")).over(preceding_rows))
    )
    return materialize_as_table(
        sampled.filter(col("chars_before") < char_budget).select("model", "text")
    )
