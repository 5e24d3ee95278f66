"""Corpus jobs that read from and write to storage paths."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from shelfscope.llm import web_archive
from shelfscope.llm.sharding import write_shards
from shelfscope.llm.tables import DOCUMENTS, PAGES, URL_RULES
from shelfscope.llm.url_filters import ALLOW, apply_url_rules


def shard_documents(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    n_shards: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Write shuffled document shards to the new directory ``output_path`` and return the rows."""
    docs = DOCUMENTS.read(spark, documents_path)
    return write_shards(docs, output_path, n_shards, octet_length("text"), seed=seed)


def write_archives(spark: SparkSession, pages_path: str, output_path: str) -> DataFrame:
    """Append pages to the WARC archives in ``output_path`` and return the record inventory.

    New records are timestamped with the current time.
    """
    web_archive.archive_pages(
        PAGES.read(spark, pages_path), output_path, datetime.now(UTC)
    )
    return web_archive.read_archive_inventory(spark, output_path)


def screen_urls(
    spark: SparkSession,
    pages_path: str,
    rules_path: str,
    output_path: str,
    default: str = ALLOW,
) -> DataFrame:
    """Apply rules to canonical page URLs and write results to the new directory ``output_path``."""
    pages = PAGES.read(spark, pages_path)
    rules = URL_RULES.read(spark, rules_path)
    apply_url_rules(pages, rules, default=default, canonical=True).write.parquet(
        output_path
    )
    return spark.read.parquet(output_path)
