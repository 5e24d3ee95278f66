"""SimHash fingerprints of word shingles (Charikar 2002), using only Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    bit_count,
    col,
    concat_ws,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    lpad,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from shelfscope.functions.text import empty_if_null
from shelfscope.operators.projection import with_columns_no_inline

N_BITS = 64

_OTHER_WHITESPACE = "\t\n\v\f\r"


def compute_simhashes(
    texts: DataFrame,
    keys: Sequence[str],
    shingle_words: int,
    weight: Callable[[Column], Column],
) -> DataFrame:
    """Compute one bigint ``fingerprint`` per value of ``keys``, which must identify ``text``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Every occurrence of
    ``shingle_words`` consecutive words is a term; a shorter text is a single term. A term adds its
    ``weight`` to the bits set in its XXH64 (seed 42) and subtracts it from the others. A
    fingerprint bit is 1 if its total is positive, so a text without words has fingerprint 0.

    Weights are aggregated map-side, so only one row per text is shuffled.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    normalized_text = translate(
        empty_if_null(col("text")),
        ascii_uppercase + _OTHER_WHITESPACE,
        ascii_lowercase + " " * len(_OTHER_WHITESPACE),
    )
    words = texts.select(
        *keys, array_remove(split(normalized_text, " "), "").alias("words")
    )
    # Prevent inlining, or codegen would recompute a derived key for each of the text's terms.
    words = with_columns_no_inline(words, {key: col(key) for key in keys})

    n_terms = greatest(size("words") - shingle_words + 1, lit(1))
    shifted = {
        f"word{offset}": F.slice("words", offset + 1, n_terms)
        for offset in range(shingle_words)
    }
    shingles = words.select(
        *keys, inline_outer(arrays_zip(*shifted.values())).alias(*shifted)
    )
    terms = shingles.select(*keys, concat_ws(" ", *shifted).alias("term"))
    weighted_hashes = terms.select(
        *keys,
        xxhash64("term").alias("hash"),
        when(col("term") != "", weight(col("term"))).otherwise(0).alias("weight"),
    )
    bit_exprs = (
        f"IF(2 * sum(weight * ((hash >> {bit}) & 1)) > sum(weight), 1L << {bit}, 0L)"
        for bit in range(N_BITS)
    )
    return weighted_hashes.groupBy(*keys).agg(
        expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), N_BITS // 4, "0")
