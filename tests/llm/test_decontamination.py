"""Test decontamination against a full edit-distance matrix, using synthetic items and edits."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm.decontamination import Decontaminator, Matcher, normalize
from shelfscope.llm.queries import benchmark_leaks
from shelfscope.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text
from tests.support import create_df, collect_sorted_rows, save


def min_substring_edit_distance(item, text):
    """Return the minimum edit distance from ``item`` to a substring of ``text`` and its first end offset."""
    row = [0] * (len(text) + 1)
    for item_char in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


def assert_matches_are_exact(items, text, error_rate):
    best_matches = [
        (n, *min_substring_edit_distance(item, text)) for n, item in enumerate(items)
    ]
    expected = [
        match
        for match in best_matches
        if match[1] <= int(len(items[match[0]]) * error_rate)
    ]
    assert sorted(Matcher(enumerate(items), error_rate).search(text)) == expected


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab😀", min_size=1, max_size=14), max_size=4),
    st.text("ab😀", max_size=40),
    st.sampled_from([0, 0.15, 0.3, 0.5]),
)
def test_search_matches_reference_on_short_texts_with_small_alphabet(
    items, text, error_rate
):
    assert_matches_are_exact(items, text, error_rate)


@pytest.mark.parametrize("n_edits", [0, 1, 10, 14, 15, 16, 17, 18, 40])
def test_search_matches_reference_on_long_items_near_error_threshold(n_edits):
    item = normalize(generate_text(n_edits))[:200]
    passage = apply_random_edits(item, n_edits, random.Random(n_edits))
    for text in (
        passage,
        f"{normalize(generate_text('before'))} {passage} {normalize(generate_text('after'))}",
    ):
        assert_matches_are_exact([item], text, 0.08)


@pytest.mark.parametrize("block_chars", [2_000_000, 400])
def test_drops_only_contaminated_documents(spark, block_chars):
    question = generate_text("question", 30)
    items = [
        (1, question),
        (1, question),
        (None, generate_text("other")),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    contaminated_rows = [
        (20, f"{generate_text(7, 200_000)} {question}"),
        (None, question.upper().replace(" ", ",\n")),
        (8, apply_random_edits(generate_text("other"), 9, random.Random(1))),
    ]
    docs_df = documents(spark, EDGE_CASE_DOCS + contaminated_rows * 2)
    items = create_df(spark, BENCHMARK, items)
    decontaminator = Decontaminator(block_chars=block_chars)
    assert collect_sorted_rows(
        decontaminator.keep_clean(docs_df, items)
    ) == collect_sorted_rows(documents(spark, EDGE_CASE_DOCS))
    matches = collect_sorted_rows(
        decontaminator.matches(docs_df, items), "doc_id", "item_id"
    )
    assert matches == [(None, 1), (8, None), (20, 1)]


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    assert Decontaminator().keep_clean(
        docs_df, create_df(spark, BENCHMARK, [])
    ).count() == len(EDGE_CASE_DOCS)


def test_clean_texts_sharing_a_contaminated_doc_id_are_not_flagged(spark, tmp_path):
    question = generate_text("question", 30)
    texts = question, generate_text("clean"), None
    rows = [(doc_id, text, None, None, None) for doc_id in (None, 1) for text in texts]
    save(tmp_path, DOCUMENTS, rows)
    save(tmp_path, BENCHMARK, [(6, question), (5, question)])
    expected_per_id = [(False, 0, None, None)] * 2 + [(True, 2, 5, 0)]
    expected = [(doc_id, *result) for doc_id in (None, 1) for result in expected_per_id]
    assert collect_sorted_rows(benchmark_leaks(spark, str(tmp_path))) == expected


def test_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    items = {
        item_id: normalize(text)
        for item_id, text in BENCHMARK.load(spark, sample_tables).collect()
    }
    docs_df = DOCUMENTS.load(spark, sample_tables)
    rows = benchmark_leaks(spark, sample_tables).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count() and any(row.contaminated for row in rows)
    for row in rows:
        text = normalize(row.text)
        assert (row.edit_distance == 0) == any(item in text for item in items.values())
        if row.edit_distance:
            assert (
                row.edit_distance
                == min_substring_edit_distance(items[row.closest_item], text)[0]
            )
