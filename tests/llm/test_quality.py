"""Test that the quality filter keeps clean text and rejects synthetic low-quality text."""

from pyspark.sql.functions import avg, col

from shelfscope.llm.quality import QualityFilter
from shelfscope.llm.stages import load_trusted_labels
from shelfscope.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text
from tests.support import create_df, collect_sorted_rows


def test_classifies_held_out_documents_accurately(spark, large_tables):
    is_held_out = col("doc_id") % 2 == 0
    trusted_df = load_trusted_labels(spark, large_tables).filter(~is_held_out)
    scored_df = QualityFilter().judge(DOCUMENTS.load(spark, large_tables), trusted_df)
    labelled_df = scored_df.join(
        LABELS.load(spark, large_tables).filter(is_held_out), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.06


def test_perplexity_threshold_is_set_per_language(spark):
    rows = [(n, generate_text(n, language="north"), "north") for n in range(100, 220)]
    rows += [(n, f"la la mi do re mi {n}", "song") for n in range(300, 420)]
    rows += [
        (n, generate_text(500), language)
        for n, language in enumerate([None, "north", "song", "other"], 499)
    ]
    rows += [
        (503, generate_text(500).replace(" ", "$$ "), "north"),
        (504, "an " * 60, "north"),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_DOCS)
    trusted_df = create_df(
        spark, "doc_id bigint", [(n,) for n in [None, 100, *range(100, 420)]]
    )

    scored_df = QualityFilter(min_documents=10).judge(docs_df, trusted_df).checkpoint()
    assert scored_df.count() == docs_df.count() - 1
    thresholds = dict(
        collect_sorted_rows(
            scored_df.filter("doc_id BETWEEN 499 AND 502"), "lang", "max_perplexity"
        )
    )
    assert (
        thresholds["song"]
        < thresholds[None]
        == thresholds["other"]
        <= thresholds["north"]
    )
    keep_flags = dict(
        collect_sorted_rows(
            scored_df.filter("doc_id >= 500 OR doc_id IN (7, 8)"), "doc_id", "keep"
        )
    )
    assert keep_flags == {
        7: True,
        8: True,
        500: True,
        501: False,
        502: True,
        503: False,
        504: False,
    }
    perplexities = dict(collect_sorted_rows(scored_df, "doc_id", "perplexity"))
    assert perplexities[1] == perplexities[2] == perplexities[3] > 1
    assert perplexities[8] == perplexities[9]


def test_empty_trusted_set_keeps_all_documents(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    filtered_df = QualityFilter().keep_fluent(
        docs_df, create_df(spark, "doc_id bigint", [])
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(docs_df)
