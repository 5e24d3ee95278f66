"""Entity resolution for model names: the catalog is keyed by name, but a product can have several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shelfscope.functions.links import NO_LINK
from shelfscope.operators.components import find_connected_components
from shelfscope.operators.keyed import union_all
from shelfscope.operators.similarity import similarity_self_join
from shelfscope.operators.skew import SaltedGroups
from shelfscope.plans.catalog.cards import kept
from shelfscope.session import materialize


def cluster_product_names(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cluster names connected by shared detail URLs, adding each cluster's minimum name and size.

    Each name gets an edge to the minimum name for its URL, so n names yield n edges, not n squared.
    """
    name_urls = union_all(kept(cards), catalog).filter(col("model_name") != "")
    name_urls = materialize(name_urls.select("model_name", "detail_url").distinct())

    linked_names = name_urls.filter(~col("detail_url").isin("", NO_LINK))
    by_url = SaltedGroups(linked_names, ["detail_url"], spread_by=["model_name"])
    url_stats = by_url.agg(
        F.min("model_name").alias("least"), count("*").alias("n_names")
    )
    edges = by_url.attach(url_stats.filter(col("n_names") > 1)).select(
        "model_name", "least"
    )

    roots = find_connected_components(edges).toDF("model_name", "cluster_name")
    members = union_all(
        roots, roots.withColumn("model_name", col("cluster_name")).distinct()
    )
    by_cluster = SaltedGroups(members, ["cluster_name"], spread_by=["model_name"])
    clustered = by_cluster.attach(by_cluster.agg(count("*").alias("cluster_size")))

    names = (
        name_urls.select("model_name").distinct().join(clustered, "model_name", "left")
    )
    return names.select(
        "model_name",
        coalesce("cluster_name", "model_name").alias("cluster_name"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_near_duplicate_names(catalog: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of near-duplicate catalog names, e.g. differing in case, spacing or a suffix."""
    pairs = similarity_self_join(catalog.select("model_name"), threshold)
    return pairs.toDF("name_a", "name_b", "similarity")
