"""Score a corpus with a deleted-interpolation n-gram model trained on the same corpus.

Following Jelinek and Mercer (1980), a token's probability is a mixture of a uniform distribution
and the maximum-likelihood estimates of all orders. The mixture weights are bucketed by the longest
context seen in training and the log2 of its frequency. They are fitted by expectation-maximisation
on leave-one-out counts, where each training document is predicted from all the others.

The counts grow with the corpus, so they stay distributed. Documents are tokenized once into blocks.
For each order, each block's distinct n-grams and training counts are shuffled to shards, which
aggregate them and return the totals. Pre-aggregating per block prevents frequent n-grams from
becoming hot keys. A task holds one block (or one document, if larger) or one shard in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, zeroifnull

from shelfscope.llm.batches import (
    PACKED_ARRAY_TYPE,
    decode_packed_arrays,
    compress_arrays,
    rebatch_by_text_size,
    encode_packed_arrays,
    decompress_arrays,
)
from shelfscope.llm.documents import sanitize_text
from shelfscope.llm.mixtures import (
    EVENTS_SCHEMA,
    MAX_ORDER,
    compute_ml_estimates,
    learn_weights,
    count_events,
)
from shelfscope.llm.ngrams import START, SortedKeyGroups, Sequences, split_keys_by_shard
from shelfscope.operators.keyed import union_all
from shelfscope.session import materialize_as_table

# Byte widths that fit almost all deltas between a block's sorted keys, and almost all counts.
_GAP_BYTES, _COUNT_BYTES = 6, 1

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, texts binary, n_symbols bigint, n_training bigint"
)
_REQUESTS_SCHEMA = (
    f"shard int, block bigint, gaps {PACKED_ARRAY_TYPE}, counts {PACKED_ARRAY_TYPE}"
)
_RESPONSES_SCHEMA = (
    f"shard int, block bigint, totals {PACKED_ARRAY_TYPE}, n_seen bigint"
)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class CountedCorpus(NamedTuple):
    """Tokenized documents with the training count of every n-gram they contain.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token.
    """

    blocks: DataFrame
    answers: DataFrame
    order: int
    n_training_tokens: int
    n_distinct_tokens: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        block_bytes: int = 6 << 20,
        keys_per_shard: int = 2_000_000,
    ) -> CountedCorpus:
        """Count n-grams over all rows where ``is_training`` is true, including duplicate rows."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")
        texts = docs.select(
            col("doc_id").cast("bigint"),
            sanitize_text(col("text")).alias("text"),
            is_training.eqNullSafe(True).alias("is_training"),
        )
        blocks = texts.mapInArrow(partial(_tokenize, block_bytes), _BLOCKS_SCHEMA)
        blocks = materialize_as_table(
            blocks.withColumn("block", monotonically_increasing_id())
        )
        n_symbols, n_training = _sum_columns(blocks, "n_symbols", "n_training")

        n_shards = math.ceil(n_symbols / keys_per_shard)
        responses = [
            _join_training_counts(blocks, length, n_shards)
            for length in range(1, order + 1)
        ]
        (n_unigrams,) = _sum_columns(
            responses[0].select("shard", "n_seen").distinct(), "n_seen"
        )
        # The start symbol is counted as a context but is not part of the vocabulary.
        return cls(
            blocks, union_all(*responses), order, n_training, max(n_unigrams - 1, 0)
        )

    def learn_weights(self) -> np.ndarray:
        """Fit per-bucket mixture weights for the uniform distribution and each n-gram order."""
        events = self._per_block(_count_leave_one_out_events, EVENTS_SCHEMA)
        return learn_weights(events, self.order, 1 / (self.n_distinct_tokens + 1))

    def scores(self, weights: np.ndarray) -> DataFrame:
        """Return one row per input row, with the document's log10 probability as ``score``.

        ``base_score`` is the log10 probability under an add-one unigram model, and ``n_known``
        counts the tokens seen in training. Both scores are 0 if there is no training data.
        """
        return self._per_block(
            partial(_score_block, weights, self.n_distinct_tokens), _SCORES_SCHEMA
        )

    def _per_block(
        self, block_fn: Callable[[_Block], pa.Table], schema: str
    ) -> DataFrame:
        order = self.order
        n_training = self.n_training_tokens

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return block_fn(_Block(block, responses, order, n_training))

        groups = self.blocks.groupBy("block").cogroup(self.answers.groupBy("block"))
        return groups.applyInArrow(process_block, schema)


def score_documents(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train on rows where ``is_training`` is true and score all; see ``CountedCorpus.scores``."""
    corpus = CountedCorpus.of(docs, is_training, order)
    return corpus.scores(corpus.learn_weights())


class _Block:
    """A block's tokenized texts and the n-gram totals returned by the shards."""

    def __init__(
        self, block: pa.Table, responses: pa.Table, order: int, n_training: int
    ):
        self.doc_ids = block["doc_ids"][0].values
        self.texts, self.is_training = _unpack_texts(block["texts"][0])
        self.n_training = n_training
        self._answers, self._order = responses, order

    def counts(self, less_within: np.ndarray | None = None) -> list[np.ndarray]:
        """Return the training count of the n-gram ending at each position, for each order."""
        counts = []
        for length, keys in enumerate(self.texts.keys(self._order)[1:], 1):
            responses = self._answers.filter(
                pc.equal(self._answers["order"], length)
            ).sort_by("shard")
            totals, _ = decode_packed_arrays(responses["totals"], _COUNT_BYTES)
            counts.append(
                SortedKeyGroups(keys).spread(totals.view(np.int64), less_within)
            )
        return counts


def _sum_columns(df: DataFrame, *columns: str) -> tuple[int, ...]:
    return tuple(df.agg(*(zeroifnull(F.sum(column)) for column in columns)).first())


def _tokenize(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_size(batches, block_bytes):
        texts = Sequences.of_words(docs["text"], pc.ascii_lower)
        encoded = pa.array(texts.symbols).dictionary_encode()
        is_training = docs["is_training"].to_numpy(zero_copy_only=False)
        vocab = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "texts": [compress_arrays(vocab, codes, texts.lengths, is_training)],
                "n_symbols": [len(codes)],
                "n_training": [(texts.lengths - 1)[is_training].sum()],
            }
        )


def _unpack_texts(packed: pa.Scalar) -> tuple[Sequences, np.ndarray]:
    vocab, codes, lengths, is_training = decompress_arrays(packed.as_py())
    texts = Sequences(vocab.astype(np.uint64)[codes], lengths.astype(np.int64))
    return texts, is_training.astype(bool)


def _join_training_counts(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the global training counts of the n-grams in each block and shard, sorted by key."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["texts"]):
                texts, is_training = _unpack_texts(packed)
                ngrams = SortedKeyGroups(texts.keys(order)[-1])
                counts = ngrams.sums(np.repeat(is_training, texts.lengths))
                shards, bounds = split_keys_by_shard(ngrams.distinct, n_shards)
                deltas = np.diff(ngrams.distinct, prepend=np.uint64(0))
                deltas[bounds[:-1]] = ngrams.distinct[bounds[:-1]]
                yield pa.record_batch(
                    {
                        "shard": shards,
                        "block": pa.repeat(block, len(shards)),
                        "gaps": encode_packed_arrays(deltas, bounds, _GAP_BYTES),
                        "counts": encode_packed_arrays(counts, bounds, _COUNT_BYTES),
                    }
                )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        deltas, bounds = decode_packed_arrays(requests["gaps"], _GAP_BYTES)
        counts, _ = decode_packed_arrays(requests["counts"], _COUNT_BYTES)
        prefix_sums = np.cumulative_sum(deltas, include_initial=True)
        ngrams = SortedKeyGroups(
            prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
        )
        totals = ngrams.sums(counts.view(np.int64))
        return pa.table(
            {
                "shard": requests["shard"],
                "block": requests["block"],
                "totals": encode_packed_arrays(
                    ngrams.spread(totals), bounds, _COUNT_BYTES
                ),
                "n_seen": np.full(len(requests), np.count_nonzero(totals)),
            }
        )

    requests = blocks.select("block", "texts").mapInArrow(
        build_requests, _REQUESTS_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        aggregate_shard, _RESPONSES_SCHEMA
    )
    return materialize_as_table(responses).withColumn("order", lit(order))


def _count_leave_one_out_events(block: _Block) -> pa.Table:
    """Count EM events, estimating each training token with its own document left out."""
    texts = block.texts
    doc_indices = block.texts.owners
    leave_one_out_counts = block.counts(less_within=doc_indices)
    n_other_tokens = (block.n_training - (texts.lengths - 1))[doc_indices]
    positions = np.flatnonzero(
        block.is_training[doc_indices] & (texts.symbols != START)
    )
    return count_events(
        *compute_ml_estimates(
            leave_one_out_counts, n_other_tokens[positions], positions
        )
    )


def _score_block(weights: np.ndarray, n_distinct: int, block: _Block) -> pa.Table:
    positions = np.flatnonzero(block.texts.symbols != START)
    sum_by_doc = partial(np.bincount, block.texts.owners[positions])
    n_training = np.broadcast_to(block.n_training, len(positions))
    counts = block.counts()
    buckets, estimates = compute_ml_estimates(counts, n_training, positions)
    component_probs = [1 / (n_distinct + 1), *estimates]
    token_probs = sum(
        weight[buckets] * prob for weight, prob in zip(weights.T, component_probs)
    )
    unigram_counts = counts[0][positions]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.is_training,
            "n_tokens": block.texts.lengths - 1,
            "n_known": sum_by_doc(unigram_counts > 0).astype(np.int64),
            "train_tokens": np.full(len(block.doc_ids), block.n_training),
            "base_score": sum_by_doc(
                np.log10((unigram_counts + 1) / (block.n_training + n_distinct + 1))
            ),
            "score": sum_by_doc(np.log10(token_probs)),
        }
    )
