"""Test that each pipeline stage drops exactly the expected rows, using synthetic documents."""

import corpus_pipeline
from shelfscope.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from shelfscope.session import materialize_as_table
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted_rows, save


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n), "north") for n in range(200)] + [
        (None, generate_text("no id", 5000), None)
    ]
    numeric_rows = [(n, f"{n} {n + 1} {n + 2}", "north") for n in range(200, 230)]
    question = generate_text("question", 30)
    bad_rows = [
        (300, generate_text(300).replace(" ", "### "), "north"),
        (301, generate_text(1), "north"),
        (2, generate_text(2), "north"),
        (302, f"{generate_text(302)} {question}", "north"),
    ]
    save(
        tmp_path,
        LABELS,
        [(n, 1, None) for n in range(230)] + [(300, 0, 0), (None, None, None)],
    )
    save(tmp_path, BENCHMARK, [(1, question)])

    docs_df = documents(spark, clean_rows + numeric_rows + bad_rows)
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize_as_table(stage(spark, docs_df, str(tmp_path)))
        dropped_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df[["doc_id"]].exceptAll(output_df[["doc_id"]])
            )
        ]
        assert output_df.columns == docs_df.columns or name == "byte_level_bpe"
        docs_df = output_df
    assert dropped_ids_by_stage == {
        "quality_classifier": [300],
        "language_id": list(range(200, 230)),
        "simhash_near_dedup": [2, 301],
        "benchmark_decontamination": [302],
        "byte_level_bpe": [],
    }


def test_empty_tables_produce_empty_output(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        save(tmp_path, table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
