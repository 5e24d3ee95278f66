"""Document scoring with a sharded additive n-gram model that no executor has to load in full.

A text's log probability is the sum of count times weight over its n-grams, which is a join of the
documents' n-gram counts with the model. The model is range-partitioned by key into shards. Each
block of documents sends one compressed payload of counts (``cell``) to every shard, which emits one
partial sum per document. A Bloom filter drops most n-grams that are not in the model, so the join
shuffles about half as many bytes as the texts contain.

To avoid hot keys, a frequent n-gram is sent only once per block, and the shards are replicated
until the join has as many tasks as the document scan. Each task holds one shard in memory and
streams the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, isnotnull, sequence, struct
from pyspark.sql.types import ArrayType, StructType

from shelfscope.llm.batches import (
    compress_arrays,
    iter_slices,
    rebatch_by_text_size,
    decompress_arrays,
    configure_arrow_batch_size,
)
from shelfscope.llm.ngrams import (
    EMPTY_KEY,
    SortedKeyGroups,
    Sequences,
    split_keys_by_shard,
)
from shelfscope.session import get_partition_count

# Weights are summed in fixed point (millionths of a bit), so sums are independent of their order.
_UNITS_PER_BIT = 1_000_000

_BLOCK_BYTES = 6 << 20
_MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_FILTER_WORD = 4
_FILTER_SHIFTS = (0, 6, 12)


def compute_cross_entropies(
    docs: DataFrame,
    weights: DataFrame,
    tokenize: Callable[[pa.Array], Sequences],
    order: int,
    ngrams_per_shard: int = 250_000,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``cross_entropy``, in bits per token.

    The other columns of ``docs`` must identify the text; rows that match on them are aggregated
    into one row. ``weights`` is a materialized table of ``key`` and ``weight``.
    """
    configure_arrow_batch_size(docs.sparkSession)
    n_ngrams = weights.count()
    n_shards = math.ceil(n_ngrams / ngrams_per_shard)
    n_copies = max(get_partition_count(docs) // n_shards, 1)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(weights, n_ngrams)
    )

    id_columns = [name for name in docs.columns if name != "text"]
    docs = docs.select(struct(*id_columns).alias("doc"), "text")
    doc_type = StructType([*docs.schema["doc"].dataType]).add("n_tokens", "long")
    payload_schema = StructType.fromDDL("task int, cell binary").add(
        "docs", ArrayType(doc_type)
    )
    sum_schema = StructType.fromDDL("units bigint, n_predicted bigint").add(
        "doc", doc_type
    )

    count_ngrams = partial(
        _build_count_shards, tokenize, order, bloom_filter, n_shards, n_copies
    )
    payloads = docs.mapInArrow(count_ngrams, payload_schema).unionByName(
        _build_model_shards(weights, n_shards, n_copies), allowMissingColumns=True
    )
    payloads = payloads.repartitionById(n_shards * n_copies, "task")
    partial_sums = payloads.sortWithinPartitions("task", isnotnull("docs")).mapInArrow(
        _join_counts_with_weights, sum_schema
    )
    cross_entropy = -F.sum("units") / F.sum("n_predicted") / _UNITS_PER_BIT
    partial_sums = partial_sums.select("doc.*", "units", "n_predicted")
    return partial_sums.groupBy(*doc_type.names).agg(
        cross_entropy.alias("cross_entropy")
    )


def _build_bloom_filter(weights: DataFrame, n_ngrams: int) -> np.ndarray:
    """Build a Bloom filter of the model's keys, capped at 32 MB.

    False positives let more n-grams into the join but do not affect the result.
    """
    n_words = min(math.ceil(n_ngrams / _KEYS_PER_FILTER_WORD), _MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"(1L << ((key >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    key_masks = weights.selectExpr(
        f"{_key_range_expr(n_words)} AS word", f"{mask_expr} AS bits"
    )
    word_masks = key_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _bloom_might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = bloom_filter[(keys >> 32) * len(bloom_filter) >> 32]
    all_bits_set = np.uint64(1)
    for shift in _FILTER_SHIFTS:
        all_bits_set = all_bits_set & (word >> (keys >> shift & 63))
    return all_bits_set.astype(bool)


def _key_range_expr(n_ranges: int) -> str:
    return f"int(((key >>> 32) * {n_ranges}) >> 32)"


def _build_model_shards(weights: DataFrame, n_shards: int, n_copies: int) -> DataFrame:
    """Serialize each shard's sorted keys and weights, replicated for each task that uses it."""

    def serialize_shard(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy().view(np.uint64)
        sort_order = np.argsort(keys)
        payload = compress_arrays(
            _delta_encode(keys[sort_order]),
            shard["units"].to_numpy().view(np.uint32)[sort_order],
        )
        return pa.table({"shard": shard["shard"][:1], "cell": [payload]})

    sharded_weights = weights.selectExpr(
        f"{_key_range_expr(n_shards)} AS shard",
        "key",
        f"int(rint(weight * {_UNITS_PER_BIT})) AS units",
    )
    shards = sharded_weights.groupBy("shard").applyInArrow(
        serialize_shard, "shard int, cell binary"
    )
    first_task = col("shard") * n_copies
    return shards.select(
        explode(sequence(first_task, first_task + n_copies - 1)).alias("task"), "cell"
    )


def _build_count_shards(
    tokenize: Callable[[pa.Array], Sequences],
    order: int,
    known: Broadcast[np.ndarray],
    n_shards: int,
    n_copies: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one payload per block and shard, holding n-gram keys and their per-document counts."""
    # Route a document's counts to the same tasks on retry, even if the block boundaries change.
    replica = TaskContext.get().partitionId() % n_copies
    for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
        n_tokens, keys, offsets, text_indices, counts = _build_postings(
            block, tokenize, order, known.value
        )
        docs = pa.RecordBatch.from_struct_array(block["doc"])
        docs = docs.append_column("n_tokens", pa.array(n_tokens)).to_struct_array()
        shards, bounds = split_keys_by_shard(keys, n_shards)
        for shard, (low, high) in zip(shards.tolist(), pairwise(bounds)):
            postings = slice(offsets[low], offsets[high])
            has_postings = np.bincount(text_indices[postings], minlength=len(docs)) > 0
            doc_indices = (np.cumsum(has_postings) - 1)[text_indices[postings]]
            postings_per_key = np.diff(offsets[low : high + 1])
            payload = compress_arrays(
                _delta_encode(keys[low:high]),
                postings_per_key,
                doc_indices,
                counts[postings],
            )
            task = np.int32([shard * n_copies + replica])
            shard_docs = pa.ListArray.from_arrays(
                [0, has_postings.sum()], docs.filter(has_postings)
            )
            yield pa.record_batch({"task": task, "cell": [payload], "docs": shard_docs})


def _build_postings(
    block: pa.RecordBatch,
    tokenize: Callable[[pa.Array], Sequences],
    order: int,
    known: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return per-text token counts and an inverted index of the n-grams in Bloom filter ``known``.

    The index consists of the sorted keys, their posting list offsets, and the postings' text
    indices and counts. It starts with the empty n-gram, which occurs once per token in every text.
    """
    n_tokens = np.empty(len(block), np.int64)
    keys = [np.full(len(block), EMPTY_KEY, np.uint64)]
    text_indices = [np.arange(len(block), dtype="i4")]
    for chunk in iter_slices(block["text"], _BLOCK_BYTES // 4):
        sequences = tokenize(block["text"][chunk])
        n_tokens[chunk] = sequences.lengths - 1
        for order_keys in sequences.keys(order)[1:]:
            is_candidate = _bloom_might_contain(known, order_keys)
            keys.append(order_keys[is_candidate])
            text_indices.append(
                np.repeat(text_indices[0][chunk], sequences.sums(is_candidate))
            )

    keys = np.concatenate(keys)
    text_indices = np.concatenate(text_indices)
    key_groups = SortedKeyGroups(keys)
    offsets, text_indices, counts = key_groups.postings(text_indices)
    counts[: len(block)] = n_tokens
    return n_tokens, key_groups.distinct, offsets, text_indices, counts


def _join_counts_with_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Join each count payload with the preceding model shard, yielding per-document partial sums."""
    for batch in batches:
        for payload, docs in zip(batch["cell"], batch["docs"]):
            key_deltas, *columns = decompress_arrays(payload.as_py())
            keys = np.cumsum(key_deltas, dtype=np.uint64)
            if not docs.is_valid:
                model_keys = keys
                model_units = columns[0].astype(np.int32).astype(np.int64)
                continue
            postings_per_key, doc_indices, counts = columns
            positions = np.searchsorted(model_keys, keys).clip(max=len(model_keys) - 1)
            units = np.where(model_keys[positions] == keys, model_units[positions], 0)
            partial_sums = [
                np.bincount(
                    doc_indices, np.repeat(key_weights, postings_per_key) * counts
                ).astype(np.int64)
                for key_weights in (units, keys == EMPTY_KEY)
            ]
            yield pa.record_batch(
                [*partial_sums, docs.values], names=["units", "n_predicted", "doc"]
            )


def _delta_encode(sorted_keys: np.ndarray) -> np.ndarray:
    return np.diff(sorted_keys, prepend=np.uint64(0))
