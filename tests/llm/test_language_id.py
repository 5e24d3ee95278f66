"""Test language identification on held-out texts and rejection of unknown languages."""

import zlib

import pytest
from pyspark.sql.functions import length

from shelfscope.llm.language_id import LanguageIdentifier
from shelfscope.llm.queries import document_languages
from shelfscope.llm.tables import DOCUMENTS
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text
from tests.support import get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, language=language), language)
        for language in ("north", "south")
        for n in range(100)
    ]
    return LanguageIdentifier.train(
        documents(spark, [*rows, (0, "123", "digits"), (0, "Ж", None)])
    )


def identify_languages(spark, identifier, texts):
    docs_df = documents(spark, enumerate(texts))
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            docs_df.select("doc_id", identifier.identify(docs_df.text))
        )
    ]


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    docs_df = DOCUMENTS.load(spark, sample_tables)
    rows = document_languages(spark, sample_tables).join(docs_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == docs_df.count()
    assert held_out == [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 5 == 0]
    n_correct = sum(row.lang_pred == row.lang and row.accepted for row in held_out)
    assert n_correct > 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_unknown_languages_get_a_prediction_but_are_rejected(spark, identifier):
    texts = [
        generate_text("new", 30, language) for language in ("north", "south", "east")
    ] + ["zyx vak fup " * 9]
    predictions = identify_languages(spark, identifier, texts)
    assert [row.lang for row in predictions[:2]] == ["north", "south"]
    assert [row.accepted for row in predictions] == [True, True, False, False]
    assert "und" not in {row.lang for row in predictions}


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = identify_languages(
        spark, identifier, [None, "", " ", "12 !? 😀", "\u0301"]
    )
    assert set(map(tuple, predictions)) == {("und", 0.0, None, None, False)}


def test_long_text_is_scored_without_truncation(spark, identifier):
    text = generate_text(1, 100_000, "north") + generate_text(1, 300_000, "south")
    assert identify_languages(spark, identifier, [text])[0].lang == "south"


def test_filter_preserves_accepted_rows_without_shuffle(spark, identifier):
    docs_df = documents(spark, EDGE_CASE_DOCS).filter(
        "doc_id IS NULL OR doc_id IN (1, 2, 6, 8, 10)"
    )
    accepted_df = identifier.keep_accepted(docs_df)
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        docs_df.filter((length("text") > 99) & (docs_df.lang != "east"))
    )
    assert "Exchange" not in get_query_plan(accepted_df)


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_identifier = LanguageIdentifier.train(
        documents(spark, [(1, "abc", "y"), (2, "abc", "x")])
    )
    assert identify_languages(spark, tied_identifier, ["cab"])[0][:2] == ("x", 0.5)


def test_all_texts_are_undetermined_without_training_labels(spark):
    untrained_identifier = LanguageIdentifier.train(documents(spark, [(1, "no label")]))
    predictions = identify_languages(spark, untrained_identifier, ["words", "123"])
    assert [(row.lang, row.score, row.accepted) for row in predictions] == [
        ("und", 0, True),
        ("und", 0, False),
    ]
