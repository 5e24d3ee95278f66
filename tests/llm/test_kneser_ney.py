"""Test the Kneser-Ney estimator and sharded scorer against a recursive reference model."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfscope.llm import kneser_ney, language_id, quality
from shelfscope.llm.ngrams import END, START, UNKNOWN
from shelfscope.llm.sampling import sample_training_texts
from shelfscope.llm.sharded_model import compute_cross_entropies
from tests.llm.corpora import generate_text
from tests.support import create_df, collect_sorted_rows


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated Kneser-Ney over tuples of symbols."""

    def __init__(self, texts, order, modified, alphabet_size=None):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            for count in (1, 2, 3):
                k = count if modified else 1
                discount = (
                    n[1]
                    and n[k]
                    and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                )
                self.discounts[length, count] = discount if 0 < discount < k else k / 2
            counts = Counter(ngram[1:] for ngram in counts)
        self.uniform = 1 / (alphabet_size or len(self.followers[()]) + 1)

    def grams(self, symbols):
        padded = (*[START] * (self.order - 1), *symbols, END)
        return [padded[i : i + self.order] for i in range(len(symbols) + 1)]

    def probability(self, ngram):
        if not ngram:
            return self.uniform
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram), min(n, 3)]
            for symbol, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def cross_entropy(self, symbols):
        return -np.mean(
            [math.log2(self.probability(ngram)) for ngram in self.grams(symbols)]
        )


def symbols(tokenize, text):
    return tokenize(pa.array([text])).symbols[1:-1].tolist()


def test_reference_model_probabilities_sum_to_one():
    texts = [symbols(quality.training_words, generate_text(n)) for n in range(20)]
    model = ReferenceKneserNeyModel(texts, 3, modified=True)
    vocabulary = [*model.followers[()], UNKNOWN]
    for context in [(START, START), (UNKNOWN, UNKNOWN), *list(model.followers)[:5]]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
def test_sharded_scores_match_reference(spark, order):
    training_texts = [generate_text(n, 200) for n in range(30)] + [
        generate_text(0, 90),
        generate_text(1, 50),
        "",
        "an an an an",
    ]
    texts = [
        *training_texts[-6:],
        *(generate_text(n) for n in range(50, 70)),
        "never seen",
        "An. AN, an an",
    ]
    training_df = create_df(
        spark, "model string, text string", [("", text) for text in training_texts]
    )
    weights = kneser_ney.fit_kneser_ney(
        training_df, quality.training_words, order, modified=True
    )

    docs_df = create_df(
        spark, "n int, text string", [*enumerate(texts), (0, texts[0])]
    ).repartition(3)
    scores = collect_sorted_rows(
        compute_cross_entropies(
            docs_df, weights, quality.words, order, ngrams_per_shard=3000
        )
    )
    model = ReferenceKneserNeyModel(
        [symbols(quality.training_words, t) for t in training_texts],
        order,
        modified=True,
    )
    assert [row[:2] for row in scores] == [
        (n, len(t.split()) + 1) for n, t in enumerate(texts)
    ]
    expected = [model.cross_entropy(symbols(quality.words, text)) for text in texts]
    assert [row[2] for row in scores] == pytest.approx(expected, abs=1e-5)


def test_character_models_match_reference(spark, monkeypatch):
    for module in (kneser_ney, language_id):
        monkeypatch.setattr(module, "WINDOW", 37)
    training_texts = {
        language: generate_text(1, 300, language) for language in ("north", "south")
    }
    labelled_df = create_df(spark, "lang string, text string", training_texts.items())
    texts = [
        generate_text(2, 9, "north"),
        generate_text(2, 40, "south"),
        generate_text(2, 5, "east"),
        "Th, 12 QUE!",
        "a",
    ]
    prediction_col = language_id.LanguageIdentifier.train(labelled_df).identify(
        col("text")
    )
    predictions_df = (
        create_df(spark, "n int, text string", enumerate(texts))
        .coalesce(1)
        .select("n", prediction_col)
    )

    models = {
        language: ReferenceKneserNeyModel(
            [symbols(language_id.letters, text)], 4, False, language_id.ALPHABET_SIZE
        )
        for language, text in training_texts.items()
    }
    for text, (_, result) in zip(
        texts, collect_sorted_rows(predictions_df), strict=True
    ):
        text_symbols = symbols(language_id.letters, text)
        best, second_best = sorted(
            (model.cross_entropy(text_symbols), language)
            for language, model in models.items()
        )
        assert (result.cross_entropy, result.lang) == (
            pytest.approx(best[0], abs=1e-4),
            best[1],
        )
        assert result.lead == pytest.approx(second_best[0] - best[0], abs=1e-4)


def test_training_sample_is_bounded_deduplicated_and_covers_every_model(spark):
    rows = [("many", generate_text(n % 400)) for n in range(500)] + [
        ("lone", "a"),
        ("long", "b" * 90_000),
    ]
    training_df = create_df(spark, "model string, text string", rows)
    sample = collect_sorted_rows(sample_training_texts(training_df, max_chars=30_000))
    assert sample == sorted(set(sample))
    assert sample == collect_sorted_rows(
        sample_training_texts(training_df.repartition(3), 30_000)
    )
    assert sample[:2] == rows[-2:]
    assert 4_000 < sum(len(text) for _, text in sample[2:]) < 10_500
