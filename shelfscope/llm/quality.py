"""Quality filtering by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney word n-gram model. Some languages are harder to
predict than others, so each has its own threshold, calibrated on held-out trusted documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, log2, when

from shelfscope.llm import kneser_ney
from shelfscope.llm.documents import (
    DOCUMENT_KEY,
    sanitize_text,
    text_hash,
    exclude_documents,
)
from shelfscope.llm.ngrams import UNKNOWN, Sequences
from shelfscope.llm.sampling import sample_training_texts
from shelfscope.llm.sharded_model import compute_cross_entropies
from shelfscope.operators.skew import broadcast_if_small, measured_lookup
from shelfscope.session import materialize_as_table


@dataclass(frozen=True)
class QualityFilter:
    """Perplexity filter for documents with ``doc_id``, ``text`` and ``lang`` columns.

    The model is fitted on a sample of ``max_training_chars`` of trusted text. A language's
    threshold is ``tolerance`` times the ``quantile`` of its held-out trusted documents'
    perplexities. A null language, or one with fewer than ``min_documents`` of these, falls back to
    the global threshold. Each document is allowed ``slack_bits`` extra bits in total, because one
    rare word skews the average of a short text. Without a model or a threshold, documents are kept.
    """

    order: int = 3
    max_training_chars: int = 8_000_000
    quantile: float = 0.99
    tolerance: float = 2.0
    min_documents: int = 50
    slack_bits: float = 16

    def judge(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Score each distinct document against its perplexity threshold.

        Returns the document key, ``lang``, ``perplexity``, ``max_perplexity`` and ``keep``. The
        end-of-text token is scored too, so empty texts also have a perplexity.
        """
        trusted_ids = broadcast_if_small(
            materialize_as_table(trusted_ids.select("doc_id"))
        )
        texts = docs.select(
            "doc_id", text_hash(docs), "lang", sanitize_text(docs["text"]).alias("text")
        )
        examples = texts.withColumn("model", lit("trusted"))
        sample = sample_training_texts(
            examples, self.max_training_chars, among=trusted_ids
        )

        scores = self._perplexities(texts, sample)
        training_hashes = broadcast_if_small(sample.select(text_hash(sample)))
        held_out = scores.join(trusted_ids, "doc_id", "semi").join(
            training_hashes, "text_hash", "anti"
        )
        entropy_bits = kneser_ney.entropy_quantile(log2("perplexity"), self.quantile)
        threshold = self.tolerance * 2**entropy_bits
        global_threshold = lit(held_out.agg(threshold).first()[0]).cast("double")
        lang_thresholds = held_out.groupBy("lang").agg(
            when(count("*") >= self.min_documents, threshold).alias("limit")
        )
        with_thresholds = measured_lookup(
            scores,
            materialize_as_table(lang_thresholds),
            ["lang"],
            spread_by=DOCUMENT_KEY,
        )
        max_perplexity = coalesce("limit", global_threshold) * 2 ** (
            self.slack_bits / col("n_tokens")
        )
        with_thresholds = with_thresholds.select(
            *DOCUMENT_KEY, "lang", "perplexity", max_perplexity.alias("max_perplexity")
        )
        return with_thresholds.withColumn(
            "keep", expr("(perplexity > max_perplexity) IS NOT TRUE")
        )

    def keep_fluent(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` within their perplexity threshold, including duplicates."""
        return exclude_documents(docs, self.judge(docs, trusted_ids).filter("NOT keep"))

    def _perplexities(self, texts: DataFrame, sample: DataFrame) -> DataFrame:
        if sample.isEmpty():
            null_scores = dict.fromkeys(
                ["n_tokens", "perplexity"], lit(None).cast("double")
            )
            return texts.drop("text").distinct().withColumns(null_scores)
        weights = kneser_ney.fit_kneser_ney(
            sample, training_words, self.order, modified=True
        )
        scores = compute_cross_entropies(texts, weights, words, self.order)
        return materialize_as_table(
            scores.withColumn("perplexity", 2 ** col("cross_entropy"))
        )


def words(texts: pa.Array) -> Sequences:
    """Tokenize into lowercase words, stripping trailing ``.,;:`` and replacing each digit with 0.

    The third and later words in a run of identical words become ``UNKNOWN``. Otherwise a text that
    only repeats common words would look more fluent than prose.
    """
    sequences = Sequences.of_words(texts, _normalize)
    is_repeat = sequences.symbols == np.roll(sequences.symbols, 1)
    sequences.symbols[is_repeat & np.roll(is_repeat, 1)] = UNKNOWN
    return sequences


def training_words(texts: pa.Array) -> Sequences:
    """Tokenize with ``words`` and drop ``UNKNOWN``, so the model never learns to predict it."""
    sequences = words(texts)
    return sequences.only(sequences.symbols != UNKNOWN)


def _normalize(vocabulary: pa.Array) -> pa.Array:
    stripped = pc.utf8_rtrim(pc.utf8_lower(vocabulary), ".,;:")
    return pc.replace_substring_regex(stripped, "[1-9]", "0")
