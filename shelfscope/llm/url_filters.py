"""Scalable allowlist and blocklist filtering of URLs by host and path.

Each URL is expanded into its candidate rule expressions: every host suffix combined with every path
prefix. Candidates are equi-joined to the rules on a SHA-256 hash prefix. Matches are then verified
against the full digest, and the highest-precedence rule is selected.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    least,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from shelfscope.functions.text import empty_if_null
from shelfscope.llm.url_parts import canonical_parts, lowercase_host, written_parts
from shelfscope.operators.projection import with_columns_no_inline
from shelfscope.operators.skew import measured_lookup
from shelfscope.session import materialize_as_table

ALLOW, BLOCK = "allow", "block"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    names = ("verdict", "host", "path")
    schema = pa.schema(dict.fromkeys(names, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, r)) for r in rules], schema)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key_col: str = "page_id",
    default: str = ALLOW,
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Match each URL against the rules and assign a verdict.

    Returns one row per distinct ``key_col`` and ``url``, with ``host``, ``path``, ``rule`` and
    ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path extends from the host to a
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If ``canonical`` is set,
    ``canonical_parts`` is used instead, so ports, percent-encoding and ``..`` cannot bypass a rule.

    A rule has a ``verdict``, ``host`` and ``path``. It matches URLs on that host or any subdomain
    whose path starts with the rule's path. A null rule path is treated as empty and matches every
    path; rules without a host or verdict are ignored. The longest rule takes precedence, with ties
    broken by the longer host and then in favor of ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``.
    """
    rules = _hash_rules(rules, prefix_bytes)
    parts = (canonical_parts if canonical else written_parts)(col("url"))
    urls = with_columns_no_inline(pages.select(col(key_col).alias("key"), "url"), parts)
    probes = _with_digests(_expand_url_expressions(urls, rules), prefix_bytes).drop(
        "expression"
    )

    rules = rules.select("prefix", col("digest").alias("rule_digest"), "precedence")
    joined = measured_lookup(probes, rules, ["prefix"], spread_by=["key", "url"])
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    return (
        joined.groupBy("key", "url")
        .agg(F.max(match_precedence).alias("best"))
        .select(
            col("key").alias(key_col),
            "url",
            *(part.alias(name) for name, part in parts.items()),
            col("best.expression").alias("rule"),
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _with_digests(df: DataFrame, prefix_bytes: int) -> DataFrame:
    df = df.withColumn("digest", unhex(sha2("expression", 256)))
    return df.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    rules = rules.select(
        "verdict",
        lowercase_host(col("host")).alias("host"),
        empty_if_null(col("path")).alias("path"),
    )
    rules = rules.filter(col("verdict").isNotNull())
    # Drop invalid rules: hosts never contain a slash, and non-empty paths always start with one.
    rules = rules.filter("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
    rules = _with_digests(
        rules.withColumn("expression", concat("host", "path")), prefix_bytes
    )
    precedence = struct(
        length("expression").alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        "expression",
    )
    deduplicated = rules.groupBy("prefix", "digest", "host", "path").agg(
        F.max(precedence).alias("precedence")
    )
    return materialize_as_table(deduplicated)


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into one row per candidate ``expression``, with at least one row per URL.

    Host suffixes start at label boundaries and path prefixes end after slashes, up to the maximum
    depth of any rule. Paths are also truncated to the length of each rule path that has no trailing
    slash.
    """
    n_labels = regexp_count("host", lit(r"\.")) + 1
    n_slashes = regexp_count("path", lit("/"))
    max_labels, max_slashes, path_lengths = rules.agg(
        coalesce(F.max(n_labels), lit(1)),
        zeroifnull(F.max(n_slashes)),
        collect_set(when(~col("path").endswith("/"), length("path"))),
    ).first()

    label_counts = sequence(lit(1), least(n_labels, lit(max_labels)))
    suffixes = transform(label_counts, lambda n: _substring_index(col("host"), ".", -n))
    depths = array_remove(sequence(lit(0), least(n_slashes, lit(max_slashes))), 0)
    prefixes = array_union(
        transform(
            depths, lambda n: concat(_substring_index(col("path"), "/", n), lit("/"))
        ),
        transform(lit(path_lengths).cast("array<int>"), lambda n: left(col("path"), n)),
    )
    hosts = urls.select("key", "url", explode(suffixes).alias("suffix"), "path")
    candidates = hosts.select(
        "key", "url", "suffix", explode_outer(prefixes).alias("start")
    )
    return candidates.select(
        "key", "url", concat_ws("", "suffix", "start").alias("expression")
    )


def _substring_index(text: Column, delimiter: str, count: Column) -> Column:
    return call_function("substring_index", text, lit(delimiter), count)
