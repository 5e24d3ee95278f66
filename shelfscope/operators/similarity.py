"""Similarity joins on character trigrams that avoid comparing all pairs.

Texts are compared by the Jaccard similarity of their trigram sets, after Unicode NFKC
normalization, lowercasing and whitespace removal. Two filters prune the candidate pairs. Neither
has false negatives, so the result equals an all-pairs comparison for tables of any size.

* Prefix filter (Wang et al., 2012). With grams sorted by ascending frequency, two sufficiently
  similar sets share two of their first few grams, so these gram pairs serve as join keys. In a
  large table no single gram is selective, but pairs of the rarest ones still are.
* Bitmap filter (Sandes et al., 2020). The Hamming distance between two bitmaps is a lower bound on
  the number of grams in which the sets differ, which prunes most remaining pairs inside the join.

Identical gram sets are deduplicated before the search.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_union,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from shelfscope.functions.text import WHITE_SPACE
from shelfscope.operators.keyed import union_all
from shelfscope.operators.skew import SaltedGroups
from shelfscope.session import materialize

# Number of hash buckets for gram counts, which bounds their broadcast size. The counts are only
# used to sort the grams, and any order gives the same result.
_COUNT_SLOTS = 1 << 19

# Grams of a long prefix are hashed into classes of about this size, and paired only within a class.
_GRAMS_PER_CLASS = 8


def similarity_self_join(texts: DataFrame, threshold: float) -> DataFrame:
    """Return similar pairs of distinct texts in a one-column table as ``(left, right, similarity)``.

    Each pair appears once, with ``left < right``.
    """
    tokenized = materialize(_with_trigrams(_prepare_join_side(texts, is_left=True)))
    gram_sets = materialize(_build_trigram_sets(tokenized))
    ordered_ids = least("larger", "smaller"), greatest("larger", "smaller")
    candidates = _find_candidate_pairs(gram_sets, gram_sets, threshold).select(
        *ordered_ids
    )
    pairs = _verify_candidates(candidates, tokenized, tokenized, threshold)
    is_canonical = (col("left_id") != col("right_id")) | (col("left") < col("right"))
    return pairs.filter(is_canonical).select(
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
        "similarity",
    )


def similarity_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return similar text pairs across two one-column tables as ``(left, right, similarity)``."""
    texts = union_all(
        _prepare_join_side(left, is_left=True), _prepare_join_side(right, is_left=False)
    )
    tokenized = materialize(_with_trigrams(texts))
    gram_sets = materialize(_build_trigram_sets(tokenized))
    is_left = col("is_left")
    left_sets = gram_sets.filter(is_left)
    right_sets = gram_sets.filter(~is_left)
    candidates = _find_candidate_pairs(left_sets, right_sets, threshold).union(
        _find_candidate_pairs(right_sets, left_sets, threshold).select(
            "smaller", "larger"
        )
    )
    pairs = _verify_candidates(
        candidates, tokenized.filter(is_left), tokenized.filter(~is_left), threshold
    )
    return pairs.select("left", "right", "similarity")


def _prepare_join_side(texts: DataFrame, is_left: bool) -> DataFrame:
    return texts.toDF("text").dropna().distinct().withColumn("is_left", lit(is_left))


def _with_trigrams(texts: DataFrame) -> DataFrame:
    """Add each text's ``grams`` and their hash ``set_id``, dropping texts with no trigrams.

    Each gram is encoded as three code points packed into one integer. This runs in Python because
    Spark has no function for Unicode normalization.
    """
    whitespace_table = dict.fromkeys(map(ord, WHITE_SPACE))

    def extract_grams(text: str) -> np.ndarray:
        normalized = (
            unicodedata.normalize("NFKC", text).lower().translate(whitespace_table)
        )
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        return np.unique(
            code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        )

    def add_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array(
                map(extract_grams, batch["valid_text"].to_pylist()),
                pa.list_(pa.int64()),
            )
            yield batch.drop_columns("valid_text").append_column("grams", grams)

    return (
        texts.select("text", "is_left", make_valid_utf8("text").alias("valid_text"))
        .mapInArrow(add_grams, "text string, is_left boolean, grams array<bigint>")
        .filter(F.size("grams") > 0)
        .withColumn("set_id", unhex(md5(col("grams").cast("string"))))
    )


def _build_trigram_sets(tokenized: DataFrame) -> DataFrame:
    """Return one row per side and gram set, with its ``grams`` (rarest first) and ``bitmap``."""
    grams = tokenized.select("set_id", "is_left", explode("grams").alias("gram"))
    grams = grams.withColumn("slot", pmod(xxhash64("gram"), lit(_COUNT_SLOTS)))
    counts = grams.groupBy("slot").agg(count("*").alias("n_texts"))
    return (
        grams.join(broadcast(counts), "slot")
        .groupBy("set_id", "is_left")
        .agg(
            sort_array(collect_set(struct("n_texts", "gram")))["gram"].alias("grams"),
            expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bitmap"),
        )
    )


def _build_prefix_index(gram_sets: DataFrame, role: str, threshold: float) -> DataFrame:
    """Explode each set into one row per join ``key``, as the larger or smaller side of a pair.

    Two sets with o grams in common share c + 1 of their first size - o + c + 1 grams. When these
    are hashed into c classes, at least two fall into the same class. c is derived from the smaller
    set's size, so that the number of keys grows linearly with text length, not quadratically.
    """
    size = F.size("grams")

    def get_tier(set_size: Column) -> Column:
        n_classes = set_size * min(threshold, 1 - threshold) / _GRAMS_PER_CLASS
        return floor(log2(greatest(n_classes, lit(1))))

    def get_min_overlap(fraction: float) -> Column:
        # The epsilon keeps 0.7 * 10 = 7.000000000000001 from being rounded up to 8.
        return ceil(size * fraction - 1e-9).cast("int")

    def hash_pairs(gram: Column, index: Column) -> Column:
        following_grams = F.slice("members", index + 2, F.size("members"))
        return transform(following_grams, lambda other: xxhash64(gram, other))

    is_larger = role == "larger"
    min_overlap = get_min_overlap(
        threshold if is_larger else 2 * threshold / (1 + threshold)
    )
    tiers = sequence(get_tier(min_overlap if is_larger else size), get_tier(size))
    n_classes = F.pow(2, "tier").cast("int")
    # Append a shared sentinel gram so that single-gram sets also produce a pair.
    prefix = F.slice(array_append("grams", -1), 1, size - min_overlap + n_classes + 1)
    members = F.filter(
        prefix, lambda gram: pmod(xxhash64(gram), n_classes) == col("class")
    )
    return (
        gram_sets.withColumn("tier", explode(tiers))
        .withColumn("class", explode(sequence(lit(0), n_classes - 1)))
        .withColumn("members", members)
        .select("set_id", size, "bitmap", flatten(transform("members", hash_pairs)))
        .toDF(role, f"{role}_size", f"{role}_bitmap", "key")
        .withColumn("key", explode_outer("key"))
    )


def _find_candidate_pairs(
    larger: DataFrame, smaller: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate set id pairs where the ``smaller`` set is no bigger than the ``larger``."""
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not at {threshold}")
    size_sum = col("larger_size") + col("smaller_size")
    size_diff = col("larger_size") - col("smaller_size")
    hamming_distance = bit_count(col("larger_bitmap").bitwiseXOR(col("smaller_bitmap")))
    min_distance = greatest(size_diff, hamming_distance)
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast
    # far too much data.
    smaller_index = _build_prefix_index(smaller, "smaller", threshold).hint("merge")
    joined = _build_prefix_index(larger, "larger", threshold).join(smaller_index, "key")
    is_candidate = (size_diff >= 0) & (
        (size_sum - min_distance) / (size_sum + min_distance) >= threshold
    )
    return joined.filter(is_candidate).select("larger", "smaller")


def _verify_candidates(
    candidates: DataFrame, left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Join candidates to their texts and keep pairs whose ``similarity`` meets ``threshold``.

    The joins are salted, as one text may have a very large number of candidates.
    """
    id_pairs = pairs = materialize(candidates.toDF("left_id", "right_id").distinct())
    for side, tokenized in (("left", left), ("right", right)):
        key = f"{side}_id"
        texts = tokenized.select("set_id", "text", "grams").toDF(
            key, side, f"{side}_grams"
        )
        candidate_texts = (
            SaltedGroups(id_pairs, [key], spread_by=id_pairs.columns)
            .agg()
            .join(texts, key)
        )
        pairs = SaltedGroups(pairs, [key], spread_by=id_pairs.columns).attach(
            candidate_texts
        )
    overlap = F.size(array_intersect("left_grams", "right_grams"))
    similarity = overlap / F.size(array_union("left_grams", "right_grams"))
    return pairs.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )
