"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, transform

from shelfscope.functions.text import WHITE_SPACE
from shelfscope.llm.batches import apply_kernel
from shelfscope.llm.documents import sanitize_text

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that always end a pre-token: before whitespace that follows non-whitespace, and
# before punctuation that follows a Latin, kana or Han letter or a digit.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])[!-/:-@、。，]"
)

# tiktoken's regex engine overflows its stack on very long whitespace runs, so they are matched
# here. As in the split pattern, a run's last character is left for the text that follows.
_SPACE = f"[{WHITE_SPACE}]"
_LONG_SPACE = re.compile(f"(?<!{_SPACE})({_SPACE}{{1000,}})(?![^{WHITE_SPACE}])")


class BytePairCodec:
    """BPE column functions for the vocabulary in a ``.tiktoken`` file, without special tokens.

    The driver reads the file and broadcasts the ranks to the executors. Texts longer than
    ``chunk_chars`` are encoded in chunks, which produces the same ids. No shuffle is needed.
    """

    def __init__(self, spark: SparkSession, rank_file: str, chunk_chars: int = 50_000):
        self._ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
        self._chunk_chars = chunk_chars

    def encode(self, text: Column) -> Column:
        """Encode ``text`` as token ids. Null or empty text produces an empty array."""
        return self._apply(_Tokenizer.encode, sanitize_text(text), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ``ids`` to bytes, which may be invalid UTF-8 for a partial sequence.

        Returns null if the array is null, or contains a null or an out-of-vocabulary id.
        """
        int_ids = transform(ids, lambda token: coalesce(token.try_cast("int"), lit(-1)))
        return self._apply(_Tokenizer.decode, int_ids, "binary")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode ``text`` in one pass, returning a struct of ``ids`` and ``decoded``."""
        result_type = "struct<ids array<int>, decoded binary>"
        return self._apply(_Tokenizer.round_trip, sanitize_text(text), result_type)

    def _apply(
        self, method: Callable[..., pa.Array], values: Column, result_type: str
    ) -> Column:
        ranks = self._ranks
        chunk_chars = self._chunk_chars
        return apply_kernel(
            values,
            lambda: partial(method, _Tokenizer(ranks.value, chunk_chars)),
            result_type,
        )


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    entries = (
        line.split() for line in Path(rank_file).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Tokenizer:
    """Executor-side implementation of ``BytePairCodec``, created once per task."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._build = partial(
            tiktoken.Encoding, "local", mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = self._build(pat_str=SPLIT_PATTERN)
        self._space_encoding = None
        self._chunk_chars = chunk_chars

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = [
            np.concatenate([*self._encode_chunks(text)]) for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, encoded)])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(encoded).astype(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy(zero_copy_only=False)
        offsets = id_lists.offsets.to_pylist()
        decoded = [
            self._decode(ids[start:stop].tolist()) for start, stop in pairwise(offsets)
        ]
        return pa.array(
            decoded, pa.binary(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_chunks(self, text: str) -> Iterator[np.ndarray]:
        for chunk in split_at_safe_boundaries(text, self._chunk_chars):
            first, *rest = (
                _LONG_SPACE.split(chunk) if len(chunk) > self._chunk_chars else [chunk]
            )
            yield self._encoding.encode_to_numpy(first, disallowed_special=())
            for whitespace, segment in zip(rest[::2], rest[1::2]):
                self._space_encoding = self._space_encoding or self._build(
                    pat_str=r"\s+"
                )
                yield self._space_encoding.encode_to_numpy(
                    whitespace, disallowed_special=()
                )
                yield self._encoding.encode_to_numpy(segment, disallowed_special=())

    def _decode(self, ids: list[int]) -> bytes | None:
        try:
            return self._encoding.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None
