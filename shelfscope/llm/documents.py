"""Compact document keys, so that filtering decisions can be joined back without the full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, min_by, struct, to_json, xxhash64

from shelfscope.functions.text import empty_if_null
from shelfscope.operators.skew import broadcast_if_small
from shelfscope.session import materialize_as_table

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash(docs: DataFrame) -> Column:
    """Return the key's text hash, which distinguishes documents with null or duplicate ids."""
    return xxhash64(docs["text"]).alias("text_hash")


def sanitize_text(text: Column) -> Column:
    """Prepare ``text`` for Python workers: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(empty_if_null(text))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``DOCUMENT_KEY``, keeping all columns."""
    return _join_on_key(docs, _materialize_keys(rejected), "left_anti")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``DOCUMENT_KEY``, keeping the row whose non-text columns sort first as JSON.

    Keys are counted without the text, and only rows with duplicate keys are aggregated in full.
    """
    counts = docs.groupBy("doc_id", text_hash(docs)).count()
    duplicate_keys = _materialize_keys(counts.filter("count > 1"))
    sort_key = to_json(
        struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    )
    duplicates = _join_on_key(docs, duplicate_keys, "left_semi").groupBy(
        "doc_id", text_hash(docs)
    )
    deduplicated = duplicates.agg(min_by(struct("*"), sort_key).alias("row")).select(
        "row.*"
    )
    return _join_on_key(docs, duplicate_keys, "left_anti").union(deduplicated)


def _materialize_keys(df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        materialize_as_table(df.select(struct(*DOCUMENT_KEY).alias("key")))
    )


def _join_on_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return docs.join(keys, struct(docs["doc_id"], text_hash(docs)) == keys["key"], how)
