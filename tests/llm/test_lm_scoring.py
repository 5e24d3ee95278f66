"""Test deleted interpolation against a reference model built from Python counters."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shelfscope.llm.lm_scoring import CountedCorpus, score_documents
from shelfscope.llm.mixtures import BUCKETS_PER_ORDER
from shelfscope.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text, split_words
from tests.support import collect_sorted_rows

NGRAM_ORDER = 3
ROWS = [row[:2] for row in EDGE_CASE_DOCS if row[0] != 7]
ROWS += [(n, generate_text(n % 70, 20 + n % 90)) for n in range(100, 220)]


def is_training(doc_id):
    return doc_id is not None and doc_id % 4 != 1


def extract_ngrams(text):
    padded = (*["start "] * (NGRAM_ORDER - 1), *split_words(text), "end ")
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


def count_ngrams(texts):
    ngrams = [
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text)
        for start in range(NGRAM_ORDER)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def event(ngram, ngram_counts, context_counts, vocab_size):
    """Return a token's weight bucket and component probabilities (uniform, then one per order)."""
    suffixes = [ngram[-length:] for length in range(1, NGRAM_ORDER + 1)]
    max_seen_order = sum(context_counts[suffix[:-1]] > 0 for suffix in suffixes)
    log2_count = (
        context_counts[suffixes[max_seen_order - 1][:-1]].bit_length() - 1
        if max_seen_order > 1
        else 0
    )
    mle_probs = [
        ngram_counts[suffix] / max(context_counts[suffix[:-1]], 1)
        for suffix in suffixes
    ]
    return max_seen_order * BUCKETS_PER_ORDER + log2_count, [
        1 / (vocab_size + 1),
        *mle_probs,
    ]


TRAINING_TEXTS = [text for doc_id, text in ROWS if is_training(doc_id)]
GRAMS, CONTEXTS = count_ngrams(TRAINING_TEXTS)
VOCABULARY = [ngram[0] for ngram in GRAMS if len(ngram) == 1]


def probability(ngram, weights):
    bucket, component_probs = event(ngram, GRAMS, CONTEXTS, len(VOCABULARY))
    return weights[bucket] @ component_probs


@pytest.fixture(scope="module")
def corpus(spark):
    docs_df = documents(spark, ROWS).repartition(3)
    training_filter = pmod("doc_id", lit(4)) != 1
    return CountedCorpus.of(
        docs_df, training_filter, NGRAM_ORDER, block_bytes=5000, keys_per_shard=1500
    )


@pytest.fixture(scope="module")
def weights(corpus):
    return corpus.learn_weights()


def test_scores_match_reference(corpus, weights):
    def build_expected_row(doc_id, text):
        unigram_counts = [GRAMS[ngram[-1:]] for ngram in extract_ngrams(text)]
        base_score = sum(
            math.log10((n + 1) / (CONTEXTS[()] + len(VOCABULARY) + 1))
            for n in unigram_counts
        )
        score = sum(
            math.log10(probability(ngram, weights)) for ngram in extract_ngrams(text)
        )
        token_stats = (
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            CONTEXTS[()],
        )
        return (
            doc_id,
            not is_training(doc_id),
            *token_stats,
            pytest.approx(base_score),
            pytest.approx(score),
        )

    scores = collect_sorted_rows(corpus.scores(weights))
    assert len(scores) == len(ROWS)
    assert all(build_expected_row(*row) in scores for row in ROWS)


def test_model_probabilities_sum_to_one(weights):
    for context in [
        ("start ", "start "),
        ("never", "seen"),
        ("never", "an"),
        *extract_ngrams(generate_text(9)),
    ]:
        total = sum(
            probability((*context[:2], word), weights) for word in [*VOCABULARY, "new "]
        )
        assert total == pytest.approx(1)


def test_learned_weights_approach_reference_em_likelihood(weights):
    probs_by_bucket = defaultdict(list)
    for text in TRAINING_TEXTS:
        doc_ngram_counts, doc_context_counts = count_ngrams([text])
        leave_one_out_counts = GRAMS - doc_ngram_counts, CONTEXTS - doc_context_counts
        for bucket, probs in (
            event(ngram, *leave_one_out_counts, len(VOCABULARY))
            for ngram in extract_ngrams(text)
        ):
            probs_by_bucket[bucket].append(probs)

    learned_loglik = em_loglik = uniform_loglik = 0
    for bucket, probs in probs_by_bucket.items():
        probs = np.array(probs)
        em_weights = np.full(NGRAM_ORDER + 1, 1 / (NGRAM_ORDER + 1))
        uniform_loglik += np.log(probs @ em_weights).sum()
        for _ in range(300):
            em_weights *= (probs / (probs @ em_weights)[:, None]).mean(axis=0)
        em_loglik += np.log(probs @ em_weights).sum()
        learned_loglik += np.log(probs @ weights[bucket]).sum()
    assert learned_loglik - uniform_loglik > 0.97 * (em_loglik - uniform_loglik) > 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    held_out_df = language_model_scores(spark, sample_tables).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = documents(spark, [(1, None), (2, "word " * 1_500_000)])
    untrained_scores_df = score_documents(docs_df, lit(False), order=2)
    assert collect_sorted_rows(untrained_scores_df) == [
        (1, True, 1, 0, 0, 0, 0),
        (2, True, 1_500_001, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(score_documents(docs_df.limit(0), lit(True), order=1)) == []
    )
