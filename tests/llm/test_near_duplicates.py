"""Test that the Gray-order index finds the same connected components as brute-force search."""

from itertools import combinations

import pytest

from shelfscope.llm.documents import deduplicate_documents
from shelfscope.llm.gray_index import find_spanning_edges
from shelfscope.llm.near_duplicates import drop_near_duplicates
from shelfscope.llm.queries import near_duplicate_components
from shelfscope.llm.tables import DOCUMENTS
from shelfscope.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    generate_clustered_fingerprints,
    documents,
    hamming_distance,
    reference_simhash,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(values, radius):
    return [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]


@pytest.mark.parametrize(("radius", "leaf_size"), [(3, 2048), (3, 7), (4, 50)])
def test_spanning_edges_match_brute_force_components(spark, radius, leaf_size):
    values = generate_clustered_fingerprints(seed=leaf_size)
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(values + values[:9]))
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, radius, leaf_size, fanout=6)
    )
    assert all(hamming_distance(*edge) > 0 for edge in edges)
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    edges = collect_sorted_rows(
        find_spanning_edges(spark.range(2048).toDF("fingerprint"), 3)
    )
    assert len(edges) == 2 * 2047
    assert len(find_connected_components(range(2048), edges)[0]) == 2048


def test_sample_components_match_brute_force(spark, sample_tables):
    rows = collect_sorted_rows(DOCUMENTS.load(spark, sample_tables), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text, 3) for doc_id, text in rows}
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_radius(set(fingerprints.values()), 3)
    )
    min_doc_ids = {
        components[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        collect_sorted_rows(near_duplicate_components(spark, sample_tables)) == expected
    )


def test_keeps_one_row_per_component(spark):
    near_duplicate_row = (
        20,
        generate_text(7, 200_000).replace("an ", "edit ", 3),
        "north",
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_DOCS, near_duplicate_row])
    )
    expected = [EDGE_CASE_DOCS[i] for i in (0, 3, 4, 5, 6, 7, 10, 11, 12, 14)]
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected)
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_exact_deduplication_is_deterministic(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (1, "a", "east"),
        (1, "b", "south"),
        (None, None, "north"),
        (2, "a", None),
    ]
    duplicates = [(1, "a", "south"), (None, None, "north"), (1, "a", "north")] * 5
    docs_df = documents(spark, duplicates + expected + duplicates)
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected)
    )
