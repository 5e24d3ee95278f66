"""Fit n-gram mixture weights per context bucket using expectation-maximisation (EM).

EM only needs a histogram of (bucket, estimates) combinations. With the estimates quantized to steps
of 0.5 in log2 space, the histogram grows logarithmically with corpus size. All held-out tokens
therefore contribute, but each iteration scans a small per-bucket table instead of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from shelfscope.session import materialize_as_table

# Events are bit-packed: one byte per order for the quantized estimate, the bucket in the high bits.
MAX_ORDER = 6
EVENTS_SCHEMA = "event bigint, n bigint"
_BUCKET_SHIFT = 8 * MAX_ORDER
_STEPS_PER_OCTAVE = 2
_ZERO_STEP = 255

BUCKETS_PER_ORDER = 64

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-7


def compute_ml_estimates(
    counts: Sequence[np.ndarray], n_tokens: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the buckets and per-order maximum-likelihood estimates of the tokens at ``positions``.

    For each order, ``counts`` holds the count of the n-gram ending at each position. This is also
    the context count for the next position at the next higher order.
    """
    buckets = np.zeros(len(positions), np.int64)
    estimates = []
    for order, ngram_counts in enumerate(counts, 1):
        context_counts = counts[order - 2][positions - 1] if order > 1 else n_tokens
        log2_counts = np.frexp(context_counts)[1] - 1 if order > 1 else 0
        buckets = np.where(
            context_counts > 0, order * BUCKETS_PER_ORDER + log2_counts, buckets
        )
        estimates.append(ngram_counts[positions] / np.maximum(context_counts, 1))
    return buckets, estimates


def count_events(buckets: np.ndarray, estimates: Sequence[np.ndarray]) -> pa.Table:
    """Count tokens by bucket and quantized estimates, returning an ``EVENTS_SCHEMA`` table."""
    events = buckets << _BUCKET_SHIFT
    for byte_index, estimate in enumerate(estimates):
        neg_log_probs = -np.log2(
            estimate.clip(min=2 ** (-_ZERO_STEP / _STEPS_PER_OCTAVE))
        )
        events |= (
            np.rint(neg_log_probs * _STEPS_PER_OCTAVE).astype(np.int64)
            << 8 * byte_index
        )
    return pa.table(list(np.unique(events, return_counts=True)), names=["event", "n"])


def learn_weights(events: DataFrame, order: int, uniform_prob: float) -> np.ndarray:
    """Fit one row of mixture weights per bucket: the uniform component first, then each order.

    Orders with an unseen context get zero weight. A bucket with no events reuses the weights of the
    next lower-frequency bucket, or equal weights if there is none.
    """
    totals = materialize_as_table(events.groupBy("event").agg(F.sum("n").alias("n")))
    by_bucket = totals.withColumn("bucket", shiftright("event", _BUCKET_SHIFT)).groupBy(
        "bucket"
    )
    weights_df = by_bucket.applyInArrow(
        lambda histogram: _fit_bucket(uniform_prob, histogram),
        "bucket bigint, weights array<double>",
    )
    weights_by_bucket = dict(weights_df.collect())

    weights = np.zeros(((order + 1) * BUCKETS_PER_ORDER, order + 1))
    for n_orders in range(order + 1):
        fallback = 1 / (n_orders + 1)
        for bucket in range(
            n_orders * BUCKETS_PER_ORDER, (n_orders + 1) * BUCKETS_PER_ORDER
        ):
            fallback = weights[bucket, : n_orders + 1] = weights_by_bucket.get(
                bucket, fallback
            )
    return weights


def _fit_bucket(uniform_prob: float, histogram: pa.Table) -> pa.Table:
    """Fit one bucket's mixture weights by EM, with add-one smoothing to keep them nonzero."""
    histogram = histogram.sort_by("event")
    events = histogram["event"].to_numpy()
    counts = histogram["n"].to_numpy()
    n_orders = histogram["bucket"][0].as_py() // BUCKETS_PER_ORDER
    steps = events[:, None] >> 8 * np.arange(n_orders) & 255
    component_probs = np.column_stack(
        [np.full(len(counts), uniform_prob), np.exp2(-steps / _STEPS_PER_OCTAVE)]
    )

    weights = np.full(n_orders + 1, 1 / (n_orders + 1))
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * ((counts / (component_probs @ weights)) @ component_probs) + 1
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return pa.table({"bucket": histogram["bucket"][:1], "weights": [weights]})
