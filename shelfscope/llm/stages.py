"""The stages of the corpus pipeline.

Each stage takes a session, the previous stage's output documents, and the directory of input
tables. Filters preserve all columns, regardless of their names. Every stage reads whole texts,
treats null text as empty, processes documents with null or duplicate ids normally, and returns
empty output for empty input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from shelfscope.llm.bpe import BytePairCodec
from shelfscope.llm.decontamination import Decontaminator
from shelfscope.llm.language_id import LanguageIdentifier
from shelfscope.llm.near_duplicates import drop_near_duplicates
from shelfscope.llm.quality import QualityFilter
from shelfscope.llm.tables import BENCHMARK, LABELS

RANK_FILE = "byte_bpe_50k.tiktoken"


def load_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels of documents that are marked as good and not marked as toxic."""
    return LABELS.load(spark, data_dir).filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with far higher perplexity than trusted ones; keep all if none are trusted.

    An empty text is scored by the probability of an immediate end-of-text token. A null ``lang``
    uses the global threshold. Duplicate rows are kept or dropped together.
    """
    return QualityFilter().keep_fluent(docs, load_trusted_labels(spark, data_dir))


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the languages in the ``lang`` column.

    Prediction uses only the text, so a wrong or null ``lang`` does not drop a row and is left
    unchanged. Duplicate rows are kept or dropped together.
    """
    return LanguageIdentifier.train(docs).keep_accepted(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates.

    Null ids sort last, duplicate rows are kept once, and all texts without words form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts and clean duplicates are kept."""
    return Decontaminator().keep_clean(docs, BENCHMARK.load(spark, data_dir))


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each row's ``token_ids``, with SHA-256 digests of the ids and of the decoded bytes.

    The ids are hashed as space-separated decimal numbers. The vocabulary is loaded from
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = BytePairCodec(spark, rank_file).round_trip(col("text"))
    ids = col("tokens.ids")
    return docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
        ids.alias("token_ids"),
    )
