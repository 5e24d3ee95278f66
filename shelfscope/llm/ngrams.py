"""Symbol-array encoding of texts, and 64-bit n-gram hash keys for language models.

Two distinct n-grams collide with probability 2^-64, in which case they are counted as one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Special symbols above the Unicode range: start of text, end of text and out-of-vocabulary.
START, END, UNKNOWN = 0x110000, 0x110001, 0x110002

# Key of the empty n-gram, which is the context of every unigram.
EMPTY_KEY = 0

# Number of positions hashed at a time, to bound the extra memory needed for a long text.
WINDOW = 1 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Sequences(NamedTuple):
    """Concatenated texts, each encoded as ``START``, its symbols and ``END``."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_characters(cls, texts: pa.Array) -> Sequences:
        """Encode texts as Unicode code points."""
        joined = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        return cls._framed(
            np.frombuffer(joined, np.uint32), pc.utf8_length(texts).to_numpy()
        )

    @classmethod
    def of_words(
        cls, texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
    ) -> Sequences:
        """Split texts on ASCII whitespace and encode each normalized word as its hash."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        words = (
            normalize(encoded.dictionary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy().astype(bool)[codes]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls._framed(
            hashes[codes[is_word]], np.bincount(text_indices, minlength=len(texts))
        )

    @classmethod
    def _framed(cls, symbols: np.ndarray, lengths: np.ndarray) -> Sequences:
        ends = np.cumsum(lengths)
        boundaries = np.column_stack([ends - lengths, ends]).ravel()
        markers = np.tile([START, END], len(lengths))
        return cls(
            np.insert(symbols, boundaries, markers), lengths.astype(np.int64) + 2
        )

    @property
    def starts(self) -> np.ndarray:
        """The position of each text's ``START``."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each position belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values by text."""
        return np.add.reduceat(values, self.starts)

    def only(self, mask: np.ndarray) -> Sequences:
        """Filter positions by ``mask``, which must keep every ``START`` and ``END``."""
        return Sequences(self.symbols[mask], self.sums(mask))

    def keys(
        self, order: int, start: int = 0, stop: int | None = None
    ) -> list[np.ndarray]:
        """For n from 0 to ``order``, return the key of the n-gram ending at each position in range.

        N-grams never cross text boundaries; they are left-padded with ``START`` instead.
        """
        lookback = min(start, order)
        symbols = self.symbols[start - lookback : stop]
        starts = np.flatnonzero(symbols == START)
        keys = [np.broadcast_to(np.uint64(EMPTY_KEY), len(symbols))]
        for _ in range(order):
            next_keys = np.roll(keys[-1], 1)
            next_keys[starts] = keys[-1][starts]
            next_keys += symbols
            next_keys *= _GOLDEN_RATIO
            next_keys ^= next_keys >> 29
            keys.append(next_keys)
        return [order_keys[lookback:] for order_keys in keys]


class SortedKeyGroups:
    """The positions of ``keys``, sorted by key and position and grouped into runs of equal keys."""

    def __init__(self, keys: np.ndarray):
        # A plain sort is several times faster than argsort, so pack positions into the keys' low
        # bits. A stable sort then fixes the rare pairs left out of order.
        n_bits = len(keys).bit_length()
        packed = keys >> n_bits << n_bits | np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        self.positions = (packed & (1 << n_bits) - 1).view(np.int64)
        sorted_keys = keys[self.positions]
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            sort_order = np.argsort(sorted_keys, kind="stable")
            self.positions = self.positions[sort_order]
            sorted_keys = sorted_keys[sort_order]
        self._opens_run = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        self._starts = np.flatnonzero(self._opens_run)
        self.distinct = sorted_keys[self._starts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values by key."""
        return np.add.reduceat(values[self.positions], self._starts, dtype=np.int64)

    def postings(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets of each key's posting list, and the postings' labels and counts.

        Within each key, labels must be non-decreasing by position.
        """
        labels = labels[self.positions]
        starts = np.flatnonzero(self._opens_run | (labels != np.roll(labels, 1)))
        offsets = np.append(np.flatnonzero(self._opens_run[starts]), len(starts))
        return offsets, labels[starts], np.diff(starts, append=len(labels))

    def spread(
        self, totals: np.ndarray, less_within: np.ndarray | None = None
    ) -> np.ndarray:
        """Map per-key ``totals`` back to the original positions.

        If ``less_within`` gives a non-decreasing label per position, subtract the number of times
        the key occurs with that position's label.
        """
        sorted_totals = totals[np.cumsum(self._opens_run) - 1]
        if less_within is not None:
            labels = less_within[self.positions]
            run_ids = np.cumsum(self._opens_run | (labels != np.roll(labels, 1)))
            sorted_totals -= np.bincount(run_ids)[run_ids]
        values = np.empty_like(sorted_totals)
        values[self.positions] = sorted_totals
        return values


def split_keys_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted ``keys``, returning the non-empty shards' ids and boundary offsets."""
    shards = ((keys >> 32) * n_shards >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], np.append(starts, len(keys))
