"""Interpolated Kneser-Ney estimation using Spark aggregations and joins.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998):

    P(symbol | context) = discounted_prob + backoff(context) * P(symbol | context[1:])

Models are stored in additive form. Each n-gram has one weight: its log gain over backing off, plus
its log backoff weight as the context of the next symbol. The log probability of a text is then the
sum of the weights of its n-grams of all orders. Unseen n-grams have zero weight, and the empty
n-gram counts once per predicted symbol. Scoring is therefore a simple lookup or join, with no
dependencies between n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    least,
    lit,
    log2,
    percentile,
    try_divide,
    when,
)

from shelfscope.llm.batches import iter_slices
from shelfscope.llm.ngrams import START, WINDOW, Sequences
from shelfscope.operators.keyed import union_all
from shelfscope.operators.skew import broadcast_if_small
from shelfscope.session import materialize_as_table, work_tables

_NGRAM_COLUMNS = ("model", "order", "key", "context", "suffix")
_COUNTS_SCHEMA = (
    "model string, order int, key bigint, context bigint, suffix bigint, count bigint"
)


def fit_kneser_ney(
    examples: DataFrame,
    tokenize: Callable[[pa.Array], Sequences],
    order: int,
    modified: bool,
    alphabet_size: int | None = None,
) -> DataFrame:
    """Fit one model per name in ``(model, text)`` rows and return ``(model, key, weight)`` in bits.

    ``modified`` uses separate discounts for counts of 1, 2 and 3 or more. Unigrams back off to a
    uniform distribution over ``alphabet_size`` symbols, which defaults to the number of observed
    symbols plus one for unknown symbols.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    uniform_prob = 1 / (lit(alphabet_size) if alphabet_size else col("followers") + 1)
    backoff = col("freed") / col("total")
    discounted_prob = (col("count") - col("discount")) / col("total")
    backoff_prob = backoff * col("lower")

    with work_tables(examples.sparkSession) as materialize:
        ngrams = materialize(
            _compute_adjusted_counts(_count_ngrams(examples, tokenize, order))
        )
        ngrams = _with_discount(
            ngrams, materialize(_estimate_discounts(ngrams, modified))
        )
        contexts = materialize(_aggregate_contexts(ngrams))
        log_backoff = log2(backoff * when(col("order") == 1, uniform_prob).otherwise(1))
        weight_dfs = [
            contexts.select(
                "model", col("context").alias("key"), log_backoff.alias("weight")
            )
        ]
        # Both join sides are materialized, so Spark can split partitions skewed by common symbols.
        for length in range(1, order + 1):
            level = ngrams.join(contexts, ["model", "order", "context"]).filter(
                f"order = {length}"
            )
            if length == 1:
                level = level.withColumn("lower", uniform_prob)
            else:
                lower_order = weight_dfs[-1].selectExpr(
                    "model", "key AS suffix", "probability AS lower"
                )
                level = level.join(lower_order, ["model", "suffix"])
            output_cols = {
                "probability": discounted_prob + backoff_prob,
                "weight": log2(1 + discounted_prob / backoff_prob),
            }
            weight_dfs.append(
                materialize(
                    level.withColumns(output_cols).select("model", "key", *output_cols)
                )
            )
        weights = (
            union_all(*weight_dfs)
            .groupBy("model", "key")
            .agg(F.sum("weight").alias("weight"))
        )
        return materialize_as_table(weights)


def entropy_quantile(cross_entropy: Column, share: float) -> Column:
    """Return an aggregate for the ``share`` quantile of cross-entropies rounded up to 0.01 bits.

    Rounding leaves a few thousand distinct values, so the aggregation state stays small regardless
    of the row count.
    """
    return percentile(ceil(cross_entropy * 100), share) / 100


def _count_ngrams(
    examples: DataFrame, tokenize: Callable[[pa.Array], Sequences], order: int
) -> DataFrame:
    """Count the ``occurrences`` of each n-gram, keeping its context and suffix keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in batch["model"].unique():
                texts = batch["text"].filter(pc.equal(batch["model"], model))
                for text_slice in iter_slices(texts, 1 << 20):
                    sequences = tokenize(texts[text_slice])
                    for start in range(0, len(sequences.symbols), WINDOW):
                        yield from _count_window_ngrams(start, model, sequences, order)

    counts = examples.mapInArrow(count_partition, _COUNTS_SCHEMA).groupBy(
        "model", "key"
    )
    key_attributes = (
        F.min(name).alias(name) for name in ("order", "context", "suffix")
    )
    return counts.agg(*key_attributes, F.sum("count").alias("occurrences"))


def _compute_adjusted_counts(counts: DataFrame) -> DataFrame:
    """Set ``count`` to the continuation count, or to the raw count for highest-order n-grams."""
    continuation_counts = counts.groupBy("model", col("suffix").alias("key")).count()
    adjusted = counts.join(continuation_counts, ["model", "key"], "left")
    return adjusted.select(
        *_NGRAM_COLUMNS, coalesce("count", "occurrences").alias("count")
    )


def _count_window_ngrams(
    start: int, model: pa.Scalar, texts: Sequences, order: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams that end in the window of positions after ``start``."""
    keys = [
        level.view(np.int64) for level in texts.keys(order, start, start + WINDOW + 1)
    ]
    target_positions = (
        np.flatnonzero(texts.symbols[start + 1 : start + WINDOW + 1] != START) + 1
    )
    for length in range(1, order + 1):
        unique_keys, first_indices, counts = np.unique(
            keys[length][target_positions], return_index=True, return_counts=True
        )
        lower_order_keys = keys[length - 1]
        positions = target_positions[first_indices]
        labels = pa.repeat(model, len(unique_keys)), np.full(
            len(unique_keys), length, np.int32
        )
        columns = [
            *labels,
            unique_keys,
            lower_order_keys[positions - 1],
            lower_order_keys[positions],
            counts,
        ]
        yield pa.record_batch(columns, names=[*_NGRAM_COLUMNS, "count"])


def _estimate_discounts(ngrams: DataFrame, modified: bool) -> DataFrame:
    """Estimate the ``discounts`` for counts of 1, 2 and 3 or more, per model and order.

    A discount falls back to half the count when there is too little data to estimate it.
    """
    base_discount = try_divide("n1", col("n1") + 2 * col("n2"))

    def estimate_discount(count: int) -> Column:
        value = count - (count + 1) * base_discount * try_divide(
            f"n{count + 1}", f"n{count}"
        )
        return when((value > 0) & (value < count), value).otherwise(count / 2)

    counts_of_counts = (
        count_if(col("count") == count).alias(f"n{count}") for count in range(1, 5)
    )
    discounts = array(
        *(estimate_discount(count if modified else 1) for count in (1, 2, 3))
    )
    order_stats = ngrams.groupBy("model", "order").agg(*counts_of_counts)
    return order_stats.select("model", "order", discounts.alias("discounts"))


def _with_discount(ngrams: DataFrame, discounts: DataFrame) -> DataFrame:
    ngrams = ngrams.join(broadcast_if_small(discounts), ["model", "order"])
    return ngrams.withColumn("discount", col("discounts")[least("count", lit(3)) - 1])


def _aggregate_contexts(ngrams: DataFrame) -> DataFrame:
    """Compute the number of distinct next symbols, total count and total discount per context."""
    return ngrams.groupBy("model", "order", "context").agg(
        F.count("*").alias("followers"),
        F.sum("count").alias("total"),
        F.sum("discount").alias("freed"),
    )
