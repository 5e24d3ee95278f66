"""Tests for reading and writing WARC files, using synthetic records, some deliberately corrupt."""

import gzip
import os
import re
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import regexp_extract, spark_partition_id
from pyspark.sql.types import StructType

from shelfscope.llm import warc_source
from shelfscope.llm.queries import archived_pages
from shelfscope.llm.tables import PAGES
from shelfscope.llm.warc_source import WarcReader, read_warc, write_warc
from shelfscope.llm.web_archive import read_archive_inventory, archive_pages
from shelfscope.operators import skew
from shelfscope.statements import load_statement
from tests.llm.corpora import assert_pages_match_sql, with_conflicting_columns
from tests.support import create_df, get_query_plan, collect_sorted_rows, save

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\nNote: one\r\n two\r\n"
    b"Content-Type: application/http;msgtype=response\r\nCONTENT-LENGTH: 22\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\n\xff\r\n\r\n\r\n",
]
LONG_TEXT = "é" * 50
EMBEDDED_RECORDS_TEXT = "\r\n\r\n" + THIRD_PARTY_RECORDS[0].decode() * 3


def read_without_spark(path, schema, *filters):
    reader = WarcReader(str(path), StructType.fromDDL(schema), 1 << 20)
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(THIRD_PARTY_RECORDS)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "_unfinished.warc").write_bytes(b"WAR")
    schema = "warc_type string, note string, http_headers string, payload binary"
    expected = [
        ("response", "one two", "HTTP/1.1 200 OK", b"\xff\r\n"),
        ("warcinfo", None, None, b"a\r\n\r\nb"),
    ]
    assert collect_sorted_rows(read_warc(spark, str(tmp_path), schema)) == sorted(
        expected * 3
    )


def test_pruned_and_filtered_payloads_are_not_decoded(spark, tmp_path, monkeypatch):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    decoded = []
    monkeypatch.setattr(
        warc_source, "split_block", lambda _, block: (decoded.append(block), block)
    )
    assert read_without_spark(tmp_path / "a.warc", "content_length int") == [
        (6,),
        (22,),
    ]
    type_filter = datasource.EqualTo(("warc_type",), "warcinfo")
    read_without_spark(tmp_path, "warc_type string, payload binary", type_filter)
    assert decoded == [b"a\r\n\r\nb"]


@pytest.mark.parametrize(
    ("name", "damaged"),
    [
        ("a.warc", THIRD_PARTY_RECORDS[1][:-9]),
        ("a.warc", THIRD_PARTY_RECORDS[0].replace(b": 6", b": six")),
        ("a.warc", b"<html>"),
        ("a.warc.gz", gzip.compress(THIRD_PARTY_RECORDS[0])[:-12]),
    ],
    ids=["cut off", "no length", "no archive", "cut gzip"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, name, damaged):
    (tmp_path / name).write_bytes(damaged)
    with pytest.raises(ValueError, match=f"{name} is not a valid archive"):
        read_without_spark(tmp_path, "warc_type string")


@pytest.mark.parametrize("compressed", [True, False])
def test_splits_large_files_without_losing_records(spark, tmp_path, compressed):
    schema = "n int, payload binary"
    rows = [(n, EMBEDDED_RECORDS_TEXT.encode() + os.urandom(n)) for n in range(400)]
    write_warc(
        create_df(spark, schema, rows).coalesce(1),
        str(tmp_path),
        compressed,
        file_bytes=99_000,
    )
    assert len([*tmp_path.glob("*.warc"), *tmp_path.glob("*.warc.gz")]) == 2

    records = read_warc(spark, str(tmp_path), schema, partition_bytes=20_000)
    records = collect_sorted_rows(records.withColumn("task", spark_partition_id()))
    assert [record[:2] for record in records] == rows
    assert len({record[2] for record in records}) >= 6


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    schema = "warc_type string, n bigint, payload binary"
    warc_types = ("response", "revisit", "", None)
    rows = [(warc_type, n, b"x") for warc_type in warc_types for n in (-1, 2, 10, None)]
    records = create_df(spark, schema, rows)
    write_warc(records, str(tmp_path))
    for condition, is_pushed in [
        (
            "warc_type LIKE 're%' AND warc_type <> 'revisit' AND n > -1 AND n <= 10",
            True,
        ),
        ("warc_type NOT IN ('a', 'response') AND n IS NULL", True),
        ("(n = 2 OR warc_type LIKE '%it') AND payload = X'78'", False),
    ]:
        filtered_df = read_warc(spark, str(tmp_path), schema, where=condition)
        assert (
            collect_sorted_rows(filtered_df)
            == collect_sorted_rows(records.filter(condition))
            != []
        )
        assert (
            not re.search("Condition : .*warc_type", get_query_plan(filtered_df))
        ) == is_pushed


def test_downstream_filter_does_not_affect_reused_dataframe(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records = read_warc(spark, str(tmp_path))
    assert (records.filter("warc_type = 'response'").count(), records.count()) == (1, 2)


def test_archived_pages_matches_sql(spark, sample_tables, tmp_path):
    pages = [
        None,
        "",
        None,
        "x" * 99,
        "x" * 99,
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT,
        EMBEDDED_RECORDS_TEXT,
        "y" * 6_000_000,
    ]
    urls = [None, "http://a.example/\r\nWARC-Type: revisit", " "] * 4
    save(
        tmp_path,
        PAGES,
        [(5 - n, url, html) for n, (url, html) in enumerate(zip(urls, pages))],
    )
    save(tmp_path / "none", PAGES, [])
    for data_dir in (sample_tables, str(tmp_path), str(tmp_path / "none")):
        result = archived_pages(spark, data_dir)
        assert_pages_match_sql(result, load_statement("archived_pages"), data_dir)


def test_handles_null_and_duplicate_ids_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows = [
        (None, "a", LONG_TEXT),
        (1, "a", LONG_TEXT),
        (1, "a", LONG_TEXT),
        (1, "b", LONG_TEXT),
    ]
    fetched_at = datetime(2024, 3, 1, tzinfo=UTC)
    archive_pages(
        with_conflicting_columns(create_df(spark, PAGES, rows)),
        str(tmp_path),
        fetched_at,
    )

    size_and_digest = 100, sha256(LONG_TEXT.encode()).hexdigest()
    assert collect_sorted_rows(read_archive_inventory(spark, str(tmp_path))) == [
        (None, *size_and_digest, "revisit", 1),
        *[(1, *size_and_digest, "response", None)] * 2,
        (1, *size_and_digest, "revisit", 1),
    ]
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert warc_bytes.count(LONG_TEXT.encode()) == 2
    assert warc_bytes.count(b"WARC-Date: 2024-03-01T00:00:00Z\r\n") == 4


@pytest.mark.parametrize("block_column", ["", ", payload binary"])
def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path, block_column):
    warcinfo, response = THIRD_PARTY_RECORDS
    (tmp_path / "a.warc").write_bytes(warcinfo + response[:-9])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(warcinfo) + gzip.compress(response)[:-30]
    )
    (tmp_path / "c.warc").write_bytes(
        warcinfo + response.replace(b": 22", b": 999999999999999")
    )
    (tmp_path / "d.warc").write_bytes(response)
    schema = f"warc_type string, _corrupt_record string{block_column}"
    records = read_warc(spark, str(tmp_path), schema)
    corrupt_file = regexp_extract(
        "_corrupt_record", r"([^/]+) is not a valid archive", 1
    )
    assert collect_sorted_rows(records.select("warc_type", corrupt_file)) == [
        *[(None, name) for name in ("a.warc", "b.warc.gz", "c.warc")],
        ("response", None),
        *[("warcinfo", None)] * 3,
    ]
    assert (
        len(read_without_spark(tmp_path, schema, datasource.IsNotNull(("warc_type",))))
        == 4
    )


def test_resumes_at_next_offset_after_corrupt_record(spark, tmp_path):
    warcinfo, response = THIRD_PARTY_RECORDS
    (tmp_path / "a.warc").write_bytes(warcinfo[::-1] + response)
    (tmp_path / "a.warc.offsets").write_text(f"{len(warcinfo)}\n")
    corrupt_row, valid_row = read_without_spark(
        tmp_path / "a.warc", "warc_type string, _corrupt_record string"
    )
    assert f"bytes 0 to {len(warcinfo)}" in corrupt_row[1]
    assert valid_row == ("response", None)


def test_skips_hidden_subdirectories(spark, tmp_path):
    crawl_dir = tmp_path / "_crawl"
    for folder in (crawl_dir / "day=1", crawl_dir / "_temporary" / "0"):
        folder.mkdir(parents=True)
        (folder / "a.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    assert read_without_spark(crawl_dir, "warc_type string") == [("warcinfo",)]


def test_decodes_http_body_and_preserves_raw_payload(spark, tmp_path):
    raw_payload = gzip.compress(LONG_TEXT.encode())
    schema = "http_headers string, payload binary, http_body binary"
    rows = [
        ("HTTP/1.1 200 OK\r\nContent-Encoding: gzip", raw_payload, LONG_TEXT.encode())
    ]
    write_warc(create_df(spark, schema, rows).coalesce(1), str(tmp_path))
    assert read_without_spark(tmp_path, schema) == rows
