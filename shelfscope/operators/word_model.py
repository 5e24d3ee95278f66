"""A naive Bayes classifier for short texts, stored as a table of word counts.

Unlike MLlib's, the model is a DataFrame, so there is no limit on vocabulary size or label count,
and a training example can be held out by subtracting its own counts. This gives a leave-one-out
prediction for every example in a single pass, without cross-validation folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    map_entries,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfscope.functions.text import SPACE
from shelfscope.operators.skew import skew_join, measured_lookup

SMOOTHING = 2.0

# Sentinel token added to every text, so that its counts are the number of examples per label.
_PRIOR_TOKEN = ""
_LOG_ZERO = -1e18


def count_words(examples: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Train the model by counting examples per word and label, as ``(word, label, n)``."""
    words = examples.select(
        explode(_tokenize(text_col)).alias("word"),
        col(label_col).cast("string").alias("label"),
    )
    return words.groupBy("word", "label").agg(count("*").alias("n"))


def with_label_probabilities(
    texts: DataFrame, counts: DataFrame, text_col: str, own_label: str | None = None
) -> DataFrame:
    """Add ``chances``, a map from label to probability, to the distinct rows of ``texts``.

    A text's candidate labels are those seen with any of its words, plus the two most frequent
    labels. If ``texts`` are the training examples for ``counts``, pass their label column as
    ``own_label`` to get leave-one-out probabilities.
    """

    def held_out_count(label: Column) -> Column:
        return (
            (label == col(own_label).cast("string")).cast("int")
            if own_label
            else lit(0)
        )

    is_word = col("word") != _PRIOR_TOKEN
    train_count = col("_entry.n") - held_out_count(col("_entry.rival.label"))
    # Cast to decimal so that the sum does not depend on row order.
    gain = (
        when(is_word, log1p(train_count / SMOOTHING))
        .otherwise(0)
        .cast("decimal(20, 15)")
    )
    in_vocab = (
        is_word & col("_entry.is_first") & (col("_entry.total") > int(bool(own_label)))
    )
    words = texts.withColumn("word", explode(_tokenize(text_col)))
    text_stats = (
        skew_join(words, _build_word_index(counts), ["word"], [text_col])
        .filter(~is_word | (train_count > 0) | in_vocab)
        .groupBy(*texts.columns, "_entry.rival")
        .agg(
            F.sum(gain).cast("double").alias("gain"),
            count_if(in_vocab).alias("n_known"),
            bool_or(when(is_word, train_count > 0).otherwise(train_count >= 0)).alias(
                "competes"
            ),
        )
        .groupBy(*texts.columns)
        .agg(
            collect_list(when(col("competes"), struct("rival.*", "gain"))).alias(
                "rivals"
            ),
            F.sum("n_known").alias("n_known"),
        )
        .withColumns(
            {"rivals": sort_array("rivals"), "n_words": size(_tokenize(text_col)) - 1}
        )
    )
    n_exclusive_words = col("n_words") - col("n_known") if own_label else 0
    vocab_size = (
        counts.filter(is_word).select("word").distinct().count() - n_exclusive_words
    )

    def log_score(candidate: Column) -> Column:
        denominator = (
            candidate.n_words
            - held_out_count(candidate.label) * col("n_words")
            + SMOOTHING * vocab_size
        )
        log_prior = coalesce(
            log(candidate.n_texts - held_out_count(candidate.label)), lit(_LOG_ZERO)
        )
        return (
            log_prior
            + candidate.gain
            - col("n_known") * zeroifnull(log(denominator / SMOOTHING))
        )

    scored = text_stats.withColumn("scores", transform("rivals", log_score))
    probabilities = map_from_arrays("rivals.label", _softmax(col("scores")))
    return scored.select(*texts.columns, probabilities.alias("chances"))


def most_likely_label(probabilities: Column) -> Column:
    """Return the label with the highest probability, breaking ties by the smallest label."""
    sort_keys = transform(
        map_entries(probabilities), lambda e: struct(-e.value, e.key.alias("label"))
    )
    return array_min(sort_keys)["label"]


def _softmax(scores: Column) -> Column:
    """Normalize log scores to probabilities, using log-sum-exp to avoid underflow."""

    def log_add_exp(acc: Column, score: Column) -> Column:
        return greatest(acc, score) + log1p(exp(-F.abs(acc - score)))

    def normalize(log_total: Column) -> Column:
        return transform(scores, lambda score: exp(score - log_total))

    return aggregate(scores, lit(float("-inf")), log_add_exp, normalize)


def _tokenize(text_col: str) -> Column:
    return array_union(array(lit(_PRIOR_TOKEN)), split(lower(text_col), f"{SPACE}+"))


def _build_word_index(counts: DataFrame) -> DataFrame:
    """Index counts by ``word``, adding the word's ``total`` and label statistics as ``rival``.

    ``is_first`` flags one entry per word. The prior token keeps only the two most frequent labels.
    """
    is_word = col("word") != _PRIOR_TOKEN
    label_stats = counts.groupBy("label").agg(
        F.sum(when(~is_word, col("n"))).alias("n_texts"),
        zeroifnull(F.sum(when(is_word, col("n")))).alias("n_words"),
    )
    word_stats = counts.groupBy("word").agg(
        F.sum("n").alias("total"), F.min("label").alias("first")
    )
    top_priors = counts.filter(~is_word).orderBy(desc("n"), "label").limit(2)
    pruned_counts = counts.filter(is_word).union(top_priors)
    entry = struct(
        "n",
        "total",
        (col("label") == col("first")).alias("is_first"),
        struct("label", "n_texts", "n_words").alias("rival"),
    )
    entries = measured_lookup(
        pruned_counts, label_stats, ["label"], spread_by=["word"]
    ).join(word_stats, "word")
    return entries.select("word", entry.alias("_entry"))
