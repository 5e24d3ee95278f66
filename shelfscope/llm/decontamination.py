"""Benchmark decontamination using approximate substring matching.

An item allowed k errors is split into k + 1 pieces, so by the pigeonhole principle every occurrence
contains at least one piece exactly. An Aho-Corasick automaton finds all pieces in a single pass.
Each candidate is then verified hierarchically over two pieces, four and so on, using the
bit-parallel edit distance of Myers (1999). This rejects false positives early without missing any
match (Navarro and Baeza-Yates 1999).

Matching ignores case, ASCII punctuation and the amount of whitespace.
The search runs within each input partition and does not shuffle the documents.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from shelfscope.llm.batches import apply_kernel
from shelfscope.llm.documents import (
    DOCUMENT_KEY,
    sanitize_text,
    text_hash,
    exclude_documents,
)
from shelfscope.operators.keyed import union_all
from shelfscope.session import materialize_as_table

_MATCHES_TYPE = "array<struct<item_id bigint, distance bigint, end bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_id", "distance", "end"], pa.int64()))
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Decontaminator(NamedTuple):
    """Searches documents for benchmark items, given as a DataFrame of ``item_id`` and ``text``.

    The maximum edit distance (insertions, deletions and substitutions) is ``error_rate`` times the
    item's length. Null items and those shorter than ``min_item_chars`` after normalization are
    skipped, as they could match by chance. Items are broadcast in blocks of about ``block_chars``
    characters, with one scan of the documents per block.
    """

    error_rate: float = 0.08
    min_item_chars: int = 20
    block_chars: int = 2_000_000

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per distinct document-item match, with the document key and ``item_id``.

        ``distance`` is the minimum edit distance, and ``end`` is the end offset in the normalized
        text of an occurrence with that distance.
        """
        if not 0 <= self.error_rate < 1:
            raise ValueError(
                f"the error rate must be from 0 to below 1, not {self.error_rate}"
            )
        items = items.select(
            "item_id", sanitize_text(col("text")).alias("text")
        ).distinct()
        n_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
        n_blocks = math.ceil(n_chars / self.block_chars)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_matches = (
            self._search(docs, items.filter(block_id == i)) for i in range(n_blocks)
        )
        return union_all(*block_matches).distinct()

    def keep_clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark item, preserving duplicates."""
        return exclude_documents(docs, self.matches(docs, items))

    def _search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        normalized = ((item_id, normalize(text)) for item_id, text in items.collect())
        valid_items = [
            item for item in normalized if len(item[1]) >= max(self.min_item_chars, 1)
        ]
        items_bc = docs.sparkSession.sparkContext.broadcast(valid_items)
        error_rate = self.error_rate
        matches = apply_kernel(
            sanitize_text(docs["text"]),
            lambda: Matcher(items_bc.value, error_rate).search_all,
            _MATCHES_TYPE,
        )
        doc_matches = docs.select("doc_id", text_hash(docs), matches.alias("matches"))
        return materialize_as_table(
            doc_matches.select(*DOCUMENT_KEY, inline("matches"))
        )


def normalize(text: str) -> str:
    """Case-fold ``text``, replace ASCII punctuation with spaces and collapse whitespace."""
    return " ".join(
        text.casefold().encode().translate(_PUNCTUATION_TO_SPACE).decode().split()
    )


class Matcher:
    """Approximate substring matcher for normalized items, created once per task."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float):
        postings_by_piece = defaultdict(list)
        for item_id, text in items:
            item = _ItemPattern(item_id, text, n_pieces=int(len(text) * error_rate) + 1)
            for piece in range(item.n_pieces):
                postings_by_piece[text[item.cut(piece) : item.cut(piece + 1)]].append(
                    (item, piece)
                )
        self._pieces = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._pieces.add_word(piece, postings)
        self._pieces.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Return the id, minimum distance and end offset of each item in normalized ``text``."""
        best, verified = {}, set()
        for hit_end, postings in self._pieces.iter(text) if len(self._pieces) else ():
            for item, piece in postings:
                item_start = hit_end + 1 - item.cut(piece + 1)
                if (
                    (item, item_start) in verified
                    or item in best
                    and best[item][0] == 0
                ):
                    continue
                if match := item.verify(text, item_start, piece):
                    verified.add((item, item_start))
                    best[item] = min(match, best.get(item, match))
        return [(item.item_id, *match) for item, match in best.items()]

    def search_all(self, texts: pa.Array) -> pa.Array:
        """Normalize and ``search`` each text in the batch."""
        matches = [self.search(normalize(text)) for text in texts.to_pylist()]
        return pa.array(matches, _MATCHES_ARROW_TYPE)


class _ItemPattern:
    """An item's piece boundaries and a bitmask of positions for each of its characters."""

    def __init__(self, item_id: int, text: str, n_pieces: int):
        self.item_id, self.n_pieces = item_id, n_pieces
        self._length = len(text)
        self._positions = defaultdict(int)
        for position, character in enumerate(text):
            self._positions[character] |= 1 << position

    def cut(self, piece: int) -> int:
        """Return the start offset of ``piece`` within the item."""
        return piece * self._length // self.n_pieces

    def verify(self, text: str, item_start: int, piece: int) -> tuple[int, int] | None:
        """Verify an exact hit on ``piece`` near ``item_start``; return (distance, end) or None.

        If n pieces match with fewer than n errors, the same is true of one of their two halves.
        """
        span = 1
        while True:
            span *= 2
            first = piece - piece % span
            stop = min(first + span, self.n_pieces)
            low = self.cut(first)
            high = self.cut(stop)
            max_errors = stop - first - 1
            start = max(item_start + low - max_errors, 0)
            distance, end = self._closest(
                low, high, text[start : item_start + high + max_errors]
            )
            if distance > max_errors:
                return None
            if span >= self.n_pieces:
                return distance, start + end

    def _closest(self, low: int, high: int, window: str) -> tuple[int, int]:
        """Return the edit distance and end of the best match for ``item[low:high]`` in ``window``.

        One column of the DP matrix is stored as bit vectors of its +1 and -1 vertical deltas
        (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero
        diagonal deltas.
        """
        length = high - low
        mask = (1 << length) - 1
        last_row_bit = 1 << length - 1
        get_char_mask = self._positions.get
        vp, vn = mask, 0
        distance = length
        best_distance = length
        best_end = 0
        for end, character in enumerate(window, 1):
            eq = get_char_mask(character, 0) >> low & mask
            d0 = ((eq & vp) + vp ^ vp) | eq | vn
            hp = vn | ~(d0 | vp)
            hn = vp & d0
            if hp & last_row_bit:
                distance += 1
            elif hn & last_row_bit:
                distance -= 1
                if distance < best_distance:
                    best_distance, best_end = distance, end
            hp <<= 1
            vp = (hn << 1 | ~(d0 | hp)) & mask
            vn = hp & d0 & mask
        return best_distance, best_end
