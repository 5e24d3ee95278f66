"""Language identification using character-level language models.

Each language has an interpolated Kneser-Ney model over lowercase letters and word boundaries,
stored as parallel arrays of sorted n-gram hashes and their weights. A text is assigned the language
with the lowest cross-entropy per character. Inference requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

from shelfscope.llm import kneser_ney
from shelfscope.llm.batches import apply_kernel
from shelfscope.llm.documents import sanitize_text, text_hash
from shelfscope.llm.ngrams import EMPTY_KEY, WINDOW, Sequences
from shelfscope.llm.sampling import sample_training_texts
from shelfscope.operators.skew import broadcast_if_small

UNDETERMINED = "und"

# Shared by all languages; otherwise models with small alphabets would score unseen letters higher.
ALPHABET_SIZE = 1 << 16

# Total bits allowed above the threshold, since one rare word can skew the average of a short text.
SLACK_BITS = 16

_RESULT_TYPE = "struct<lang string, score double, cross_entropy double, lead double, accepted boolean>"

SortedModel = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a model and a maximum accepted cross-entropy per language."""

    models: Broadcast[dict[str, SortedModel]]
    order: int
    limits: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        labelled_docs: DataFrame,
        order: int = 4,
        max_training_chars: int = 8_000_000,
        false_rejection_rate: float = 0.0001,
    ) -> LanguageIdentifier:
        """Train on the ``lang`` and ``text`` columns, ignoring rows with a null ``lang``.

        The models are fitted on a sample of ``max_training_chars`` across all languages, which
        also bounds the broadcast size. The held-out texts calibrate the rejection thresholds. Each
        threshold is the median midpoint between the best and second-best cross-entropies of that
        language's texts, raised if it would reject more than ``false_rejection_rate`` of them.
        A language with no calibration data uses the highest threshold of the others, if any.
        """
        examples = labelled_docs.filter(col("lang").isNotNull()).select(
            col("lang").alias("model"), sanitize_text(col("text")).alias("text")
        )
        sample = sample_training_texts(examples, max_training_chars)
        weights = kneser_ney.fit_kneser_ney(
            sample, letters, order, modified=False, alphabet_size=ALPHABET_SIZE
        )
        identifier = cls(
            labelled_docs.sparkSession.sparkContext.broadcast(
                _collect_sorted_models(weights)
            ),
            order,
        )

        train_hashes = broadcast_if_small(sample.select(text_hash(sample)))
        held_out = examples.join(
            train_hashes, text_hash(examples) == train_hashes["text_hash"], "left_anti"
        )
        return replace(
            identifier, limits=identifier._calibrate(held_out, false_rejection_rate)
        )

    def identify(self, text: Column) -> Column:
        """Return a struct with the predicted language of ``text``, breaking ties alphabetically.

        ``score`` is the probability of ``lang`` among the known languages, ``cross_entropy`` is in
        bits per character, ``lead`` is the margin over the second-best language in the same unit,
        and ``accepted`` indicates whether the text is within the language's threshold. A text that
        is null or has no letters is ``und`` with score 0 and is rejected. If no models were
        trained, all texts are ``und``, and those with letters are accepted.
        """
        models = self.models
        order = self.order
        limits = self.limits
        return apply_kernel(
            sanitize_text(text),
            lambda: partial(_identify_languages, models.value, order, limits),
            _RESULT_TYPE,
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` is accepted, preserving duplicates."""
        return docs.filter(self.identify(docs["text"])["accepted"])

    def _calibrate(
        self, examples: DataFrame, false_rejection_rate: float
    ) -> dict[str, float]:
        predictions = examples.select(
            "model", self.identify(col("text")).alias("found")
        )
        correct_predictions = predictions.select("model", "found.*").filter(
            "lang = model AND cross_entropy IS NOT NULL"
        )
        cross_entropy = col("cross_entropy")
        threshold = greatest(
            kneser_ney.entropy_quantile(cross_entropy + col("lead") / 2, 0.5),
            kneser_ney.entropy_quantile(cross_entropy, 1 - false_rejection_rate),
        )
        return dict(correct_predictions.groupBy("lang").agg(threshold).collect())


def letters(texts: pa.Array) -> Sequences:
    """Tokenize ``texts`` into lowercase letters and marks, with a single space around each word."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    return Sequences.of_characters(
        pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
    )


def _collect_sorted_models(weights: DataFrame) -> dict[str, SortedModel]:
    table = weights.toArrow()
    models = {}
    for language in sorted(table["model"].unique().to_pylist()):
        model_rows = table.filter(pc.equal(table["model"], language))
        keys = model_rows["key"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(keys)
        models[language] = keys[sort_indices], model_rows["weight"].to_numpy()[
            sort_indices
        ].astype(np.float32)
    return models


def _lookup_weights(model: SortedModel, query_keys: np.ndarray) -> np.ndarray:
    keys, weights = model
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, weights[indices], np.float64(0))


def _compute_total_bits(
    models: dict[str, SortedModel], order: int, texts: Sequences
) -> np.ndarray:
    """Compute the negative log2 likelihood of each text under each model.

    N-grams are deduplicated within each window before lookup.
    """
    base_weights = [
        _lookup_weights(model, np.uint64([EMPTY_KEY])) for model in models.values()
    ]
    bits = -np.outer(base_weights, texts.lengths - 1)
    for start in range(0, len(texts.symbols), WINDOW):
        _, *keys = texts.keys(order, start, start + WINDOW)
        encoded = pa.array(keys[-1]).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        positions = np.empty(len(encoded.dictionary), np.intp)
        positions[codes] = np.arange(len(codes))
        unique_keys, suffix_indices = np.unique(
            [level[positions] for level in keys], return_inverse=True
        )

        offsets = texts.starts - start
        in_window = (offsets < WINDOW) & (offsets + texts.lengths > 0)
        for row, model in enumerate(models.values()):
            weights = _lookup_weights(model, unique_keys)[suffix_indices].sum(axis=0)
            bits[row, in_window] -= np.add.reduceat(
                weights[codes], offsets[in_window].clip(min=0)
            )
    return bits


def _identify_languages(
    models: dict[str, SortedModel],
    order: int,
    limits: Mapping[str, float],
    texts: pa.Array,
) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_unknown = ~has_letter | (not models)
    languages = list(models) or [UNDETERMINED]
    sequences = letters(texts)
    bits = (
        _compute_total_bits(models, order, sequences)
        if models
        else np.zeros((1, len(texts)))
    )

    best_indices = bits.argmin(axis=0)
    sorted_bits = np.sort(bits, axis=0)
    entropies = sorted_bits[:2] / (sequences.lengths - 1)
    default_threshold = max(limits.values(), default=math.inf)
    thresholds = np.array(
        [limits.get(language, default_threshold) for language in languages]
    )[best_indices]
    allowed_bits = thresholds * (sequences.lengths - 1) + SLACK_BITS
    fields = {
        "lang": pa.array(
            np.where(
                is_unknown, UNDETERMINED, np.array(languages, object)[best_indices]
            )
        ),
        "score": pa.array(
            np.where(
                is_unknown, 0, 1 / np.exp2(sorted_bits[0] - sorted_bits).sum(axis=0)
            )
        ),
        "cross_entropy": pa.array(entropies[0], mask=is_unknown),
        "lead": pa.array(
            entropies[-1] - entropies[0], mask=is_unknown | (len(languages) < 2)
        ),
        "accepted": pa.array(has_letter & (sorted_bits[0] <= allowed_bits)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
