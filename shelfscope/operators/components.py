"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). A chain of length n takes about log2(n) iterations, and no component
has to fit in a single task. Leaves are pruned before each iteration, so the many small components
finish early and later iterations process only long chains. Each iteration also contracts a bounded
number of edges within each partition, so the algorithm stops once the remaining graph is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from shelfscope.operators.skew import SaltedGroups, skew_join
from shelfscope.session import materialize_as_table, work_tables

EDGES_PER_TASK = 250_000


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in the two-column ``edge_list`` to the smallest node in its component.

    Returns ``(node, root)`` for every connected node, excluding the roots themselves.
    """
    src, dst = map(col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with work_tables(edge_list.sparkSession) as materialize:
        return materialize_as_table(_contract_to_stars(edges.distinct(), materialize))


def _contract_to_stars(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Contract edges from a larger ``node`` to a smaller ``root`` into one star per component."""
    edges = materialize(edges)
    n_partitions = edges.count() // EDGES_PER_TASK + 1
    edges = _contract_within_partitions(edges.coalesce(n_partitions), EDGES_PER_TASK)
    if n_partitions == 1:
        return edges
    edges = materialize(edges)
    inner_nodes = materialize(_find_inner_nodes(edges))
    if inner_nodes.isEmpty():
        return edges

    flagged_edges = materialize(
        skew_join(edges, inner_nodes, ["node"], spread_by=["root"])
    )
    inner_edges = _small_star(
        _large_star(flagged_edges.filter("is_inner").drop("is_inner"))
    )
    inner_edges = materialize(_contract_to_stars(inner_edges, materialize))
    leaves = flagged_edges.filter(col("is_inner").isNull())
    leaves = skew_join(
        leaves, inner_edges.toDF("root", "top"), ["root"], spread_by=["node"]
    )
    return inner_edges.union(leaves.select("node", coalesce("top", "root")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    by_root = SaltedGroups(edges, ["root"], spread_by=["node"])
    joined = by_root.attach(by_root.agg().join(min_neighbors, "root"), "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    by_node = SaltedGroups(edges, ["node"], spread_by=["root"])
    joined = by_node.attach(by_node.agg(F.min("root").alias("lowest")))
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with a parent and degree above one, whose components are not yet stars."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = nodes.groupBy("end").agg(
        F.sum("is_node").alias("roots"), count("*").alias("links")
    )
    inner_nodes = degrees.filter((col("roots") > 0) & (col("links") > 1))
    return inner_nodes.select(col("end").alias("node"), lit(True).alias("is_inner"))


def _contract_within_partitions(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Contract each partition into stars with union-find, flushing at about ``max_nodes`` nodes."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find(node):
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        for first in batches:
            for batch in chain([first], batches):
                for edge in zip(*(column.to_pylist() for column in batch.columns)):
                    min_root, max_root = sorted(map(find, edge))
                    if min_root != max_root:
                        parent[max_root] = min_root
                if len(parent) >= max_nodes:
                    break
            yield pa.record_batch(
                [list(parent), list(map(find, parent))], schema=first.schema
            )
            parent.clear()

    return edges.mapInArrow(union_find, edges.schema)
