"""Queries that run the corpus operators with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, lit, struct, zeroifnull

from shelfscope.functions.text import empty_if_null
from shelfscope.llm import fingerprints, jobs, near_duplicates, stages
from shelfscope.llm.decontamination import Decontaminator
from shelfscope.llm.documents import DOCUMENT_KEY, text_hash
from shelfscope.llm.language_id import LanguageIdentifier
from shelfscope.llm.lm_scoring import score_documents
from shelfscope.llm.quality import QualityFilter
from shelfscope.llm.simhash import fingerprint_to_hex
from shelfscope.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from shelfscope.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rules_table
from shelfscope.session import materialize_as_table, new_scratch_folder

# Size of a record in a shard, excluding its text.
RECORD_OVERHEAD_BYTES = 16

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def training_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Shuffle the documents into shards of equal row counts and return where each was written."""
    content = empty_if_null(col("text")).cast("binary")
    size = length(content).cast("bigint") + RECORD_OVERHEAD_BYTES
    output_dir = new_scratch_folder(spark, "shards")
    return jobs.shard_documents(
        spark, DOCUMENTS.path(data_dir), output_dir, n_shards
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = DOCUMENTS.load(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    identifier = LanguageIdentifier.train(docs.filter("NOT held_out"))
    predictions = docs.select(
        "doc_id", "held_out", identifier.identify(col("text")).alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.cross_entropy",
        "found.accepted",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    return stages.tokenize(spark, DOCUMENTS.load(spark, data_dir), data_dir).drop(
        "token_ids"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's perplexity under a model of the documents labelled as good."""
    docs = DOCUMENTS.load(spark, data_dir)
    trusted_labels = stages.load_trusted_labels(spark, data_dir)
    return QualityFilter().judge(docs, trusted_labels).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and list the records read back from them."""
    return jobs.write_archives(
        spark, PAGES.path(data_dir), new_scratch_folder(spark, "archives")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out one of seven folds from training."""
    return score_documents(
        DOCUMENTS.load(spark, data_dir), is_training=~_in_fold(2, of=7)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and count its neighbours within Hamming distance 3."""
    doc_fingerprints = materialize_as_table(
        fingerprints.compute_fingerprints(DOCUMENTS.load(spark, data_dir))
    )
    with_neighbours = fingerprints.add_neighbour_stats(doc_fingerprints)
    return with_neighbours.withColumn(
        "fingerprint", fingerprint_to_hex(col("fingerprint"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and its closest match.

    Ties go to the lowest item id. Rows with a null or duplicate id are checked by their own text.
    """
    docs = DOCUMENTS.load(spark, data_dir)
    matches = Decontaminator().matches(docs, BENCHMARK.load(spark, data_dir))
    leaks = matches.groupBy(struct(*DOCUMENT_KEY).alias("key")).agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    keys = docs.select(struct("doc_id", text_hash(docs)).alias("key"))
    return keys.join(leaks, "key", "left").select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        col("closest.item_id").alias("closest_item"),
        col("closest.distance").alias("edit_distance"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    return apply_url_rules(
        PAGES.load(spark, data_dir), create_rules_table(spark, URL_RULES)
    ).drop("url")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    groups = near_duplicates.group_near_duplicates(DOCUMENTS.load(spark, data_dir))
    fingerprint = fingerprint_to_hex(col("fingerprint"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
