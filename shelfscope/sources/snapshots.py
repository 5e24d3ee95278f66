"""JSON sources for the product catalog: versioned snapshots and the legacy export."""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from shelfscope.operators.keyed import union_all
from shelfscope.sources.folders import Folder
from shelfscope.sources.outputs import JSON_OPTIONS, VersionedTable
from shelfscope.sources.tables import CATALOG_SNAPSHOT

# Maps catalog columns to their field names in the legacy export.
LEGACY_FIELDS = {
    "model_name": "제품모델명",
    "price_text": "가격",
    "image_url": "이미지URL",
    "detail_url": "상세페이지링크",
    "spec": "상세스펙",
}

# Matches the start of a product record: a brace, a quote and the start of a field name, escaped or
# not. It cannot match elsewhere, because quotes inside a string are escaped and a closing quote is
# never directly followed by a name.
_PRODUCT_START_PATTERN = re.compile(r'\{[ \t\r\n]*"(?:\\u|\w)')
_DEFAULT_PRODUCT_START = r'{"\u'
_LARGE_FILE_BYTES = 64 << 10


def catalog_snapshot_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned JSON catalog table. A missing folder reads as an empty catalog."""
    return VersionedTable(spark, path, CATALOG_SNAPSHOT.schema, "json")


def read_legacy_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of products with the legacy field names.

    Spark's JSON source would read each array in a single task, whatever its size. Instead, files
    are split on a record delimiter detected per file, and each fragment is parsed as its own array.
    A malformed file or a product without a name fails the job, to prevent silent data loss.
    """
    paths_by_delimiter = defaultdict(list)
    for uri in spark.read.text(path).inputFiles():
        paths_by_delimiter[_detect_product_start(Folder(spark, unquote(uri)))].append(
            unquote(uri)
        )
    groups = paths_by_delimiter or {_DEFAULT_PRODUCT_START: [path]}
    return union_all(
        *(_read_json_arrays(spark, path, *group) for group in groups.items())
    )


def _detect_product_start(file: Folder) -> str:
    """Detect the record delimiter from the start of the file's first product.

    Small files use the default, since they can be read unsplit if it does not match.
    """
    head = file.head(4096) if file.size() > _LARGE_FILE_BYTES else b""
    match = _PRODUCT_START_PATTERN.search(head.decode(errors="ignore"))
    return match[0] if match else _DEFAULT_PRODUCT_START


def _read_json_arrays(
    spark: SparkSession, path: str, delimiter: str, paths: list[str]
) -> DataFrame:
    raw_df = spark.read.options(**JSON_OPTIONS).text(paths, lineSep=delimiter)
    fragment = btrim("value", lit(" \t\r\n"))
    if raw_df.filter(fragment.endswith("]")).count() != len(raw_df.inputFiles()):
        raise ValueError(f"not every file in {path} is one complete JSON array")

    prefixed = concat(
        when(fragment.startswith("["), "").otherwise(f"[{delimiter}"), fragment
    )
    array_json = regexp_replace(prefixed, r",\z", "]")
    fields = ", ".join(
        f"`{legacy_name}` string" for legacy_name in LEGACY_FIELDS.values()
    )
    parsed = from_json(array_json, f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    products = (
        raw_df.filter(fragment != "[").select(inline(parsed)).toDF(*LEGACY_FIELDS)
    )
    missing_name_error = raise_error(
        f"a product in {path} has no {LEGACY_FIELDS['model_name']}"
    )
    return products.withColumn("model_name", coalesce("model_name", missing_name_error))
