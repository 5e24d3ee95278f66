"""Near-duplicate removal by SimHash.

Two documents share an edge if their fingerprints are within a small Hamming distance, and each
connected component is a group of near-duplicates. Only distinct fingerprints are indexed, so exact
duplicates cost one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from shelfscope.llm.documents import (
    DOCUMENT_KEY,
    deduplicate_documents,
    text_hash,
    exclude_documents,
)
from shelfscope.llm.gray_index import find_spanning_edges
from shelfscope.llm.simhash import compute_simhashes
from shelfscope.operators.components import find_connected_components
from shelfscope.operators.skew import SaltedGroups, measured_lookup
from shelfscope.session import materialize_as_table


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each distinct document's key, ``fingerprint``, ``component_id`` and ``is_first``.

    All shingles have equal weight. Texts without words have fingerprint 0 and are matched normally.
    ``component_id`` is the group's minimum id, and is null only if all its ids are. ``is_first``
    marks one document per group: the one with the lowest id, with ties broken by lowest text hash.
    """
    texts = docs.select("doc_id", text_hash(docs), "text")
    fingerprints = materialize_as_table(
        compute_simhashes(texts, DOCUMENT_KEY, shingle_words, lambda _: lit(1))
    )
    roots = find_connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = measured_lookup(
        fingerprints, roots, ["fingerprint"], spread_by=DOCUMENT_KEY
    ).withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "rank": struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY),
        }
    )
    groups = SaltedGroups(with_roots, ["root"], spread_by=DOCUMENT_KEY)
    return groups.attach(groups.agg(F.min("rank").alias("first"))).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("rank") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group: its first document, deduplicated if that row repeats."""
    groups = materialize_as_table(
        group_near_duplicates(docs, shingle_words, max_distance)
    )
    first_docs = exclude_documents(docs, groups.filter("NOT is_first"))
    has_duplicate_rows = docs.count() > groups.count()
    return deduplicate_documents(first_docs) if has_duplicate_rows else first_docs
