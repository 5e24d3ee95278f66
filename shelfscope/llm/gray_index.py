"""Hamming-distance self-join using a hierarchical index in Gray-code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share a prefix, so the sorted fingerprints are grouped
into a tree. Each node stores masks of the bits that are set (``ones``) or unset (``zeros``) in all
its descendants. The bits on which two nodes differ give a lower bound on the distance between their
fingerprints. The bound tightens with depth, and node pairs that exceed the radius are pruned.

Any pair within the radius is within half the radius on at least one 32-bit half. Two trees are
therefore built, one with each half as the prefix, and each also prunes at half the radius on that
prefix. No matches are lost, and the number of comparisons per node is roughly linear, rather than
cubic, in its number of shared bits.

The upper levels are traversed by joining narrow rows. Leaves have a fixed size regardless of skew,
and each candidate leaf pair is then searched locally within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bitwise_not,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from shelfscope.operators.ordered import OrderedGroups
from shelfscope.session import materialize_as_table

_LOCAL_FANOUT = 4
_PAIR_BATCH_SIZE = 1 << 14


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, leaf_size: int = 2048, fanout: int = 32
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``radius``.

    Each task emits a spanning forest of its matches, which avoids emitting every pair in a large
    cluster of near-duplicates.
    """
    leaves = _build_leaves(fingerprints, leaf_size)
    pairs = _find_candidate_leaf_pairs(leaves, radius, fanout)
    for side in ("a", "b"):
        codes = leaves.selectExpr("tree", f"node AS {side}", f"codes AS codes_{side}")
        pairs = pairs.join(codes, ["tree", side])
    return pairs.mapInArrow(
        partial(_find_leaf_edges, radius), "one bigint, other bigint"
    )


def _build_leaves(fingerprints: DataFrame, leaf_size: int) -> DataFrame:
    """Group fingerprints into leaves of Gray-ordered ``codes``. Tree 1 swaps the 32-bit halves."""
    codes = array("fingerprint", expr("(fingerprint << 32) | (fingerprint >>> 32)"))
    entries = fingerprints.select("fingerprint").distinct().select(posexplode(codes))
    entries = entries.toDF("tree", "code").withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
    leaf_entries = OrderedGroups(entries, ["tree"], ["rank"]).with_batch_number(
        "leaf", leaf_size
    )
    leaves = leaf_entries.groupBy("tree", (col("leaf") - 1).alias("node")).agg(
        sort_array(collect_list(struct("rank", "code")))["code"].alias("codes"),
        bit_and("code").alias("ones"),
        bit_and(bitwise_not("code")).alias("zeros"),
    )
    return materialize_as_table(leaves)


def _find_candidate_leaf_pairs(
    leaves: DataFrame, radius: int, fanout: int
) -> DataFrame:
    """Return the leaf pairs ``a`` <= ``b`` in each ``tree`` that remain after top-down pruning."""
    last_leaf = leaves.agg(F.max("node")).first()[0] or 0
    span = 1
    while span <= last_leaf:
        span *= fanout

    diff_bits = "((ones_a & zeros_b) | (zeros_a & ones_b))"
    is_candidate = (
        f"a <= b AND bit_count({diff_bits}) <= {radius}"
        f" AND bit_count({diff_bits} >>> 32) <= {radius // 2}"
    )
    pairs = leaves.filter("node = 0").selectExpr("tree", "node AS a", "node AS b")
    while span := span // fanout:
        nodes = leaves.groupBy("tree", expr(f"node div {span}").alias("child")).agg(
            bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
        )
        pairs = pairs.toDF("tree", "parent_a", "parent_b")
        for side in ("a", "b"):
            children = nodes.withColumn("parent", expr(f"child div {fanout}"))
            names = (f"{name}_{side}" for name in ("ones", "zeros", "parent"))
            pairs = pairs.join(
                children.toDF("tree", side, *names), ["tree", f"parent_{side}"]
            )
        pairs = pairs.filter(is_candidate).select("tree", "a", "b")
    return pairs


def _find_leaf_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for tree, *leaves in zip(
            batch["tree"].to_pylist(), batch["codes_a"], batch["codes_b"]
        ):
            endpoints = _build_spanning_forest(
                *(leaf.values.to_numpy().view(np.uint64) for leaf in leaves), radius
            )
            edges.append(endpoints << 32 | endpoints >> 32 if tree else endpoints)
        yield pa.record_batch(
            list(np.hstack(edges).view(np.int64)), names=["one", "other"]
        )


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Run union-find on matches between two leaves; return a 2 x N array of (code, root) edges."""
    codes = np.concatenate([left, right])
    roots = np.arange(len(codes))
    start_node = np.zeros(1, np.intp)
    for a, b in _search_node_pairs(
        _build_tree_levels(left),
        _build_tree_levels(right),
        start_node,
        start_node,
        radius,
    ):
        a, b = roots[a], roots[b + len(left)]
        while (needs_union := a != b).any():
            a, b = a[needs_union], b[needs_union]
            roots[np.maximum(a, b)] = np.minimum(a, b)
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            a, b = roots[a], roots[b]
    edges = np.stack([codes, codes[roots]])[:, codes != codes[roots]]
    return edges[:, np.unique(edges[0], return_index=True)[1]]


def _build_tree_levels(codes: np.ndarray) -> list[np.ndarray]:
    """Build the ones and zeros masks for each level of a tree over ``codes``, root first."""
    levels = [np.stack([codes, ~codes])]
    while (width := levels[0].shape[1]) > 1:
        levels.insert(
            0, np.bitwise_and.reduceat(levels[0], np.arange(0, width, _LOCAL_FANOUT), 1)
        )
    return levels


def _search_node_pairs(
    left: list[np.ndarray],
    right: list[np.ndarray],
    a: np.ndarray,
    b: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching index pairs under the top-level nodes ``a`` and ``b``, in bounded batches."""
    (ones_a, zeros_a), (ones_b, zeros_b) = left[0], right[0]
    diff_bits = ones_a[a] & zeros_b[b] | zeros_a[a] & ones_b[b]
    is_candidate = np.bitwise_count(diff_bits) <= radius
    is_candidate &= np.bitwise_count(diff_bits >> 32) <= radius // 2
    a, b = a[is_candidate], b[is_candidate]
    if len(left) == len(right) == 1:
        yield a, b
        return
    for start in range(0, len(a), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        if len(left) >= len(right):
            children, paired_nodes = _expand_children(a[batch], b[batch], left[1])
            yield from _search_node_pairs(
                left[1:], right, children, paired_nodes, radius
            )
        else:
            children, paired_nodes = _expand_children(b[batch], a[batch], right[1])
            yield from _search_node_pairs(
                left, right[1:], paired_nodes, children, radius
            )


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    children = (nodes[:, None] * _LOCAL_FANOUT + np.arange(_LOCAL_FANOUT)).ravel()
    in_bounds = children < level.shape[1]
    return children[in_bounds], np.repeat(paired_nodes, _LOCAL_FANOUT)[in_bounds]
