"""Test SimHash fingerprints and near-pair search against pure Python references."""

from itertools import combinations

import pytest

from shelfscope.llm import fingerprints
from shelfscope.llm.queries import document_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    generate_clustered_fingerprints,
    documents,
    hamming_distance,
    reference_simhash,
)
from tests.support import create_df, get_query_plan, collect_sorted_rows


def test_fingerprints_match_weighted_simhash(spark):
    texts = {doc_id: text for doc_id, text, _ in EDGE_CASE_DOCS}
    fingerprints_df = fingerprints.compute_fingerprints(
        documents(spark, [*texts.items(), (8, texts[8])])
    )
    assert dict(collect_sorted_rows(fingerprints_df)) == {
        doc_id: reference_simhash(text, 2, len) for doc_id, text in texts.items()
    }
    assert "Python" not in get_query_plan(
        fingerprints_df
    ) and "Arrow" not in get_query_plan(fingerprints_df)


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 6), (5, 6), (0, 1)])
def test_finds_each_near_pair_exactly_once(spark, radius, n_blocks):
    values = generate_clustered_fingerprints(seed=radius)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", zip([*values, *values[:9], None])
    )
    pairs_df = fingerprints.find_near_pairs(
        fingerprints_df, radius, n_blocks, tile_size=20
    )
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]


def test_link_counts_include_duplicates_without_adding_rows(spark):
    rows = [(n, 0) for n in range(5, 1005)] + [(1, 7), (None, 7), (2, 63), (3, -1)]
    stats_df = fingerprints.add_neighbour_stats(
        create_df(spark, "doc_id bigint, fingerprint bigint", rows)
    )
    assert stats_df.count() == len(rows)
    classes = collect_sorted_rows(
        stats_df.select("fingerprint", "class_id", "n_links").distinct()
    )
    assert classes == [(-1, 3, 0), (0, 5, 1001), (7, 1, 1002), (63, 2, 2)]


def test_sample_link_counts_match_brute_force(spark, sample_tables):
    rows = document_fingerprints(spark, sample_tables).collect()
    values = [int(row.fingerprint, 16) for row in rows]
    expected = [
        sum(hamming_distance(left, right) <= 3 for right in values) - 1
        for left in values
    ]
    assert [row.n_links for row in rows] == expected


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    fingerprints_df = fingerprints.compute_fingerprints(documents(spark, []))
    assert collect_sorted_rows(fingerprints.add_neighbour_stats(fingerprints_df)) == []
    with pytest.raises(ValueError):
        fingerprints.find_near_pairs(fingerprints_df, radius=6, n_blocks=6)
