"""SimHash document fingerprints and near-duplicate search by Hamming distance.

The search uses the permuted tables of Manku et al., "Detecting Near-Duplicates for Web Crawling"
(2007). The 64 bits are split into blocks. Fingerprints within radius r differ in at most r blocks,
so one table is built for each combination of all but r blocks, with those blocks as the join key.
The implementation uses only Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    length,
    posexplode,
    when,
    zeroifnull,
)

from shelfscope.llm.simhash import N_BITS, distance, compute_simhashes
from shelfscope.operators.skew import SaltedGroups
from shelfscope.session import materialize_as_table


def compute_fingerprints(
    texts: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shingle_size: int = 2,
    weight_fn: Callable[[Column], Column] = length,
) -> DataFrame:
    """Compute the ``fingerprint`` of ``text`` grouped by ``keys``; 0 if it is null or has no words.

    By default, terms are word bigrams and each occurrence is weighted by its length. Frequent words
    are short, so this downweights common terms without relying on corpus statistics. Null keys are
    valid. Rows with the same key are aggregated together, so repeating a row does not change its
    fingerprint.
    """
    return compute_simhashes(texts, keys, shingle_size, weight_fn)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - distance(left, right) / N_BITS


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 1000
) -> DataFrame:
    """Return all ``(one, other)`` pairs of distinct ``fingerprint`` values within ``radius``.

    Fingerprints are deduplicated and nulls are dropped first. More blocks mean more tables but
    longer keys; the default gives 20 tables with keys of about 32 bits. To mitigate skew, large
    buckets are split into tiles of about ``tile_size`` fingerprints and spread across tasks.
    """
    masks = _table_masks(radius, n_blocks)
    distinct = materialize_as_table(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = distinct.select("fingerprint", posexplode(keys).alias("table", "key"))
    buckets = SaltedGroups(entries, ["table", "key"], spread_by=["fingerprint"])
    candidates = buckets.attach(
        buckets.agg(count("*").alias("size")).filter("size > 1")
    )
    candidates = materialize_as_table(
        candidates.withColumn("n_tiles", ceil(col("size") / tile_size))
    )

    tiles = candidates.selectExpr(
        "table",
        "key",
        "fingerprint AS one",
        "pmod(xxhash64(fingerprint), n_tiles) AS tile",
    )
    probes = candidates.selectExpr(
        "table",
        "key",
        "fingerprint AS other",
        "explode(sequence(0, n_tiles - 1)) AS tile",
    )
    left, right = col("one"), col("other")
    diff_bits = left.bitwiseXOR(right)
    first_table = coalesce(
        *(
            when(diff_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
    )
    is_match = (
        (left < right)
        & (distance(left, right) <= radius)
        & (col("table") == first_table)
    )
    return (
        probes.join(tiles, ["table", "key", "tile"])
        .filter(is_match)
        .select("one", "other")
    )


def add_neighbour_stats(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to materialized rows with ``doc_id`` and ``fingerprint``.

    ``class_id`` is the minimum id with the same fingerprint, and ``n_links`` is the number of other
    rows within ``radius``. Duplicate fingerprints are counted without being expanded into pairs.
    """
    groups = SaltedGroups(fingerprints, ["fingerprint"], spread_by=["doc_id"])
    classes = groups.agg(F.min("doc_id").alias("class_id"), count("*").alias("n_links"))
    classes = materialize_as_table(classes)
    edges = find_near_pairs(classes, radius, n_blocks).selectExpr(
        "stack(2, one, other, other, one) AS (fingerprint, neighbour)"
    )
    sizes = classes.select(col("fingerprint").alias("neighbour"), "n_links")
    neighbour_counts = (
        edges.join(sizes, "neighbour")
        .groupBy("fingerprint")
        .agg(F.sum("n_links").alias("near"))
    )
    n_links = col("n_links") - 1 + zeroifnull("near")
    class_stats = classes.join(neighbour_counts, "fingerprint", "left").withColumn(
        "n_links", n_links
    )
    return groups.attach(class_stats.drop("near"))


def _table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return the key bitmask of each table as a signed 64-bit integer."""
    if not 0 <= radius < n_blocks <= N_BITS:
        raise ValueError(f"radius {radius} needs from {radius + 1} to {N_BITS} blocks")
    bounds = [N_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]
