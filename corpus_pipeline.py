"""Corpus pipeline: quality and language filters, near-deduplication, decontamination and BPE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import stages
from shelfscope.llm.tables import DOCUMENTS
from shelfscope.session import materialize_as_table

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("language_id", stages.filter_language),
    ("simhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("byte_level_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the remaining documents' tokens.

    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    """
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
