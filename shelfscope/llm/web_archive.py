"""Archive web pages as WARC files with payload deduplication."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from shelfscope.functions.text import empty_if_null
from shelfscope.llm.warc_source import read_warc, write_warc
from shelfscope.operators.keyed import union_all
from shelfscope.operators.skew import measured_lookup
from shelfscope.session import materialize_as_table

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"

# Standard WARC profile for a revisit record whose payload is identical to the referenced record's.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame, path: str, fetched_at: datetime, min_dedup_bytes: int = 100
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to the directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_dedup_bytes`` are deduplicated: the page with the lowest ID becomes a response record and
    the others become revisit records. Null IDs sort last, ties are broken by URL, and duplicate
    rows produce duplicate records. Null IDs and URLs are omitted from the headers.

    The aggregation uses digests rather than payloads, and pages are shuffled only if the duplicate
    lookup table is too large to broadcast.
    """
    page_key = struct(isnull("page_id").alias("has_no_id"), "page_id", "url")
    payload = empty_if_null(col("html")).cast("binary")
    pages = pages.select(page_key.alias("page"), payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    dupes = pages.filter(length("payload") >= min_dedup_bytes).groupBy("digest")
    dupes = dupes.agg(F.min("page").alias("original"), count("*").alias("n")).filter(
        "n > 1"
    )
    pages = measured_lookup(
        pages, materialize_as_table(dupes), ["digest"], spread_by=["page"]
    )

    is_revisit = coalesce(col("page") != col("original"), lit(False))
    columns = {
        "warc_type": when(is_revisit, "revisit").otherwise("response"),
        "warc_record_id": _record_id(col("page")),
        "warc_date": lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "warc_target_uri": col("page.url"),
        "warc_payload_digest": concat(lit("sha256:"), "digest"),
        "warc_profile": when(is_revisit, _SAME_PAYLOAD_PROFILE),
        "warc_refers_to": when(is_revisit, _record_id(col("original"))),
        "warc_refers_to_target_uri": when(is_revisit, col("original.url")),
        "page_id": col("page.page_id"),
        "content_type": lit("application/http; msgtype=response"),
        "http_headers": lit(_HTTP_HEADERS),
        "payload": when(~is_revisit, col("payload")),
    }
    write_warc(
        pages.select(*(value.alias(name) for name, value in columns.items())), path
    )


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``page_id``, ``record_type``, payload size and payload SHA-256.

    Size and digest are computed from the stored bytes. A revisit record inherits them from the
    response it references, whose page ID is in ``refers_to``; they are null if that response is
    missing from the archives.
    """

    def read_records(record_type: str, columns_ddl: str) -> DataFrame:
        schema = f"page_id bigint, warc_type string, {columns_ddl}"
        return read_warc(spark, path, schema, where=col("warc_type") == record_type)

    responses = read_records(
        "response", "warc_record_id string, payload binary"
    ).withColumns(
        {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": sha2("payload", 256),
        }
    )
    responses = materialize_as_table(responses.drop("payload"))
    revisits = materialize_as_table(read_records("revisit", "warc_refers_to string"))
    originals = responses.drop("warc_type").withColumnsRenamed(
        {"warc_record_id": "warc_refers_to", "page_id": "refers_to"}
    )
    referenced_ids = revisits.select("warc_refers_to").distinct()
    originals = materialize_as_table(
        originals.join(referenced_ids, "warc_refers_to").distinct()
    )
    revisits = measured_lookup(
        revisits, originals, ["warc_refers_to"], spread_by=["page_id"]
    )
    return union_all(responses, revisits).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "warc_type AS record_type",
        "refers_to",
    )


def _record_id(page_key: Column) -> Column:
    """Derive a UUID from the page key and payload digest, so revisits can reference responses."""
    digest = sha2(concat(to_json(page_key), "digest"), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
