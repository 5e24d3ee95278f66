"""Add expensive derived columns without repeated evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but a later filter on the new columns reuses their values.

    Catalyst pushes a filter below a projection by inlining the column's whole expression, so a
    parsed price that is tested twice is parsed three times. Wrapping the columns in a generator
    prevents this. Filters on the other columns are still pushed down to the scan.
    """
    derived = df.withColumns(dict(columns))
    other_cols = [name for name in derived.columns if name not in columns]
    return derived.select(*other_cols, inline(array(struct(*columns)))).select(
        *derived.columns
    )
