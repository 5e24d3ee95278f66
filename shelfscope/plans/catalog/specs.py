"""Parse labelled measurements, such as memory or weight, from free-text product specs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    left,
    length,
    posexplode,
    regexp_extract,
    split,
    transform,
)

from shelfscope.functions.text import NON_SPACE, null_if_empty, strip
from shelfscope.operators.projection import with_columns_no_inline

PART_SEPARATOR = " / "

# Matches a trailing token made of a number directly followed by a unit, as in "램 16GB".
_MEASURE_PATTERN = rf"(?<!{NON_SPACE})([0-9]{{1,15}}(?:\.[0-9]+)?)(\p{{L}}+)\z"


def parse_spec_attributes(catalog: DataFrame) -> DataFrame:
    """Split each spec into one row per non-empty part, with ``label``, ``quantity`` and ``unit``.

    A part with no trailing measurement is used in full as the label. Units are not normalized.
    """
    parts = array_remove(transform(split("spec", PART_SEPARATOR), strip), "")
    rows = catalog.select("model_name", posexplode(parts).alias("index", "part"))
    measure_columns = {
        name: regexp_extract("part", _MEASURE_PATTERN, group)
        for group, name in enumerate(("number", "unit"), 1)
    }
    label_length = length("part") - length("number") - length("unit")
    return with_columns_no_inline(rows, measure_columns).select(
        "model_name",
        (col("index") + 1).alias("part_no"),
        strip(left("part", label_length)).alias("label"),
        null_if_empty(col("number")).cast("double").alias("quantity"),
        null_if_empty(col("unit")).alias("unit"),
    )
