"""A Python data source that reads and writes directories of ``.warc`` and ``.warc.gz`` files.

Each row is one WARC record. ``payload`` holds the raw content, ``http_headers`` holds the status
line and headers of an HTTP message, and ``http_body`` is the dechunked, decompressed payload. Other
columns map to the WARC header of the same name. Filters on header columns are pushed down. A
record's content block is read only if its headers pass the filters and the schema requires it;
otherwise it is skipped, although in a compressed file it must still be decompressed.

A corrupt archive fails the read unless the schema includes the string column ``_corrupt_record``.
In that case, records before the corruption are kept, one row reports the error in that column with
nulls elsewhere, and reading resumes at the next indexed offset or the next file.

Files are accessed through ``pyarrow.fs``, so paths may be local, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from shelfscope.llm.http_bodies import decode_http_body
from shelfscope.llm.warc_records import (
    encode_record,
    to_header_name,
    read_next_headers,
    read_block,
    skip_block,
    split_block,
)
from shelfscope.sources.folders import Folder

RECORD_SCHEMA = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
    "warc_refers_to string, warc_payload_digest string, content_type string, "
    "content_length bigint, http_headers string, payload binary"
)

_BLOCK_COLUMNS = ("http_headers", "payload", "http_body")
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_NON_HEADER_COLUMNS = (*_BLOCK_COLUMNS, _CORRUPT_RECORD_COLUMN)
_PARTITION_BYTES = 32 << 20
_FILE_BYTES = 1 << 30
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 10_000
_OFFSETS_SUFFIX = ".offsets"

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
    partition_bytes: int = _PARTITION_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from the WARC file or directory at ``path``.

    ``schema`` selects the columns; header columns are strings or integers, and are null if the
    header is missing. Each task reads about ``partition_bytes``: several small files, or a split of
    a large file that has an offset index.

    Only ``where`` is pushed down. Spark 4.1 caches a Python source's pushed filters on the loaded
    table, so pushing down a later filter would also drop rows from every other use of the result.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).schema(schema)
    records = reader.load(Folder(spark, path).uri, partition_bytes=partition_bytes)
    pushdown_barrier = spark_partition_id() >= 0
    return records.where(where).where(pushdown_barrier)


def write_warc(
    records: DataFrame,
    path: str,
    compressed: bool = True,
    file_bytes: int = _FILE_BYTES,
) -> None:
    """Append ``records`` to the directory ``path`` as WARC files of up to about ``file_bytes``.

    Files are staged under hidden names until all tasks succeed, so retries create no duplicates.
    """
    records.sparkSession.dataSource.register(WarcSource)
    writer = records.write.format(WarcSource.name()).mode("append")
    writer.save(
        Folder(records.sparkSession, path).uri, gzip=compressed, file_bytes=file_bytes
    )


class WarcSource(datasource.DataSource):
    """Spark data source for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", _PARTITION_BYTES))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; use mode('append')")
        compressed = self.options.get("gzip", "true") == "true"
        file_bytes = int(self.options.get("file_bytes", _FILE_BYTES))
        return WarcWriter(self.options["path"], compressed, file_bytes)


class WarcReader(datasource.DataSourceReader):
    """Plans file splits and reads the records that match the pushed filters."""

    def __init__(self, uri: str, schema: StructType, partition_bytes: int):
        self._uri = uri
        self._partition_bytes = partition_bytes
        self._schema = to_arrow_schema(schema)
        self._numeric = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        self._filters = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported header filters and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Pack consecutive (file, start, end) splits into partitions up to the target size."""
        split_groups, size = [[]], 0
        for path, start, end in self._ranges():
            if size and size + end - start > self._partition_bytes:
                split_groups.append([])
                size = 0
            split_groups[-1].append((path, start, end))
            size += end - start
        return [datasource.InputPartition(splits) for splits in split_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in batches of bounded size."""
        rows, size = [], 0
        for row in chain.from_iterable(
            self._records(*split) for split in partition.value
        ):
            rows.append(row)
            size += sum(len(row.get(name) or "") for name in _BLOCK_COLUMNS)
            if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        """Yield (file, start, end) byte ranges, splitting only at indexed offsets.

        Scanning for record boundaries is unsafe because a payload may itself contain a WARC record.
        """
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        file_infos = [filesystem.get_file_info(root)]
        if file_infos[0].is_file:
            file_infos.append(filesystem.get_file_info(root + _OFFSETS_SUFFIX))
        else:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            file_infos = [
                info for info in listing if _is_visible(info.path.removeprefix(root))
            ]
        sizes = {info.path: info.size for info in file_infos if info.is_file}
        # Offsets are also recovery points after corruption, so even small files need them then.
        split_threshold = (
            0 if _CORRUPT_RECORD_COLUMN in self._schema.names else self._partition_bytes
        )
        for path in sorted(
            path for path in sizes if path.endswith((".warc", ".warc.gz"))
        ):
            offsets = []
            if sizes[path] > split_threshold and path + _OFFSETS_SUFFIX in sizes:
                with filesystem.open_input_file(path + _OFFSETS_SUFFIX) as index_file:
                    offsets = map(int, index_file.read().split())
            yield from (
                (path, *bounds) for bounds in pairwise([0, *offsets, sizes[path]])
            )

    def _records(self, path: str, start: int, end: int) -> Iterator[dict]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        with filesystem.open_input_file(path) as file:
            archive = io.BufferedReader(_FileRange(file, start, end), 1 << 18)
            if path.endswith(".gz"):
                archive = gzip.GzipFile(fileobj=archive)
            try:
                yield from self._scan(archive)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                message = f"{path} is not a valid archive within bytes {start} to {end}: {error}"
                if _CORRUPT_RECORD_COLUMN not in self._schema.names:
                    raise ValueError(message) from error
                if self._is_wanted(dict.fromkeys(self._schema.names)):
                    yield {_CORRUPT_RECORD_COLUMN: message}

    def _scan(self, archive: BinaryIO) -> Iterator[dict]:
        columns = self._schema.names
        header_columns = [name for name in columns if name not in _NON_HEADER_COLUMNS]
        needs_block = any(name in _BLOCK_COLUMNS for name in columns)
        while headers := read_next_headers(archive):
            row = {name: self._value(name, headers) for name in header_columns}
            matches_filters = self._is_wanted(row)
            if matches_filters and needs_block:
                http_headers, payload = split_block(
                    headers, read_block(archive, headers)
                )
                body = (
                    decode_http_body(http_headers, payload)
                    if "http_body" in columns
                    else None
                )
                row.update(http_headers=http_headers, payload=payload, http_body=body)
            else:
                skip_block(archive, headers)
            if matches_filters:
                yield row

    def _is_wanted(self, row: dict) -> bool:
        return all(_evaluate_filter(predicate, row) for predicate in self._filters)

    def _value(self, column: str, headers: dict[str, str]) -> str | int | None:
        value = headers.get(column.lower())
        if value is None or column not in self._numeric:
            return value
        return int(value) if value.removeprefix("-").isdecimal() else None


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes splittable WARC files with an offset index, gzipping each record separately."""

    def __init__(self, uri: str, compressed: bool, file_bytes: int):
        self._uri = uri
        self._compressed = compressed
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        """Write one task's records to hidden staging files that readers ignore."""
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        records, names = self._encoded(iterator), []
        for first_record in records:
            name = f"part-{uuid.uuid4().hex}.warc" + (".gz" if self._compressed else "")
            with filesystem.open_output_stream(
                f"{folder}/_{name}", compression=None
            ) as archive:
                offsets = self._fill(archive, chain([first_record], records))
            with filesystem.open_output_stream(
                f"{folder}/_{name}{_OFFSETS_SUFFIX}"
            ) as index_file:
                index_file.write("".join(f"{offset}\n" for offset in offsets).encode())
            names += [name + _OFFSETS_SUFFIX, name]
        return _StagedFiles(names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        """Publish the staged files of committed task attempts by renaming them."""
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            columns = [
                name for name in batch.schema.names if name not in _NON_HEADER_COLUMNS
            ]
            header_to_column = {to_header_name(column): column for column in columns}
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    headers = {
                        name: row[column] for name, column in header_to_column.items()
                    }
                    record = encode_record(
                        headers, row.get("http_headers"), row.get("payload")
                    )
                    yield (
                        gzip.compress(record, 3, mtime=0)
                        if self._compressed
                        else record
                    )

    def _fill(self, archive: pa.NativeFile, records: Iterator[bytes]) -> list[int]:
        """Write records until the target file size is reached; return up to 1,024 split offsets."""
        offsets, size = [0], 0
        for record in records:
            if size - offsets[-1] > self._file_bytes >> 10:
                offsets.append(size)
            size += archive.write(record)
            if size >= self._file_bytes:
                break
        return offsets[1:]


class _FileRange(io.RawIOBase):
    """A seekable, read-only view of a byte range within a file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (0, self._position, self._size)[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = max(min(len(buffer), self._size - self._position), 0)
        if n_bytes:
            buffer[:n_bytes] = self._file.read_at(n_bytes, self._start + self._position)
        self._position += n_bytes
        return n_bytes


def _is_visible(relative_path: str) -> bool:
    return not any(name.startswith(("_", ".")) for name in relative_path.split("/"))


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    if isinstance(predicate, datasource.In) and None in predicate.value:
        return False
    supported = (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    return (
        isinstance(predicate, supported)
        and predicate.attribute[0] not in _NON_HEADER_COLUMNS
    )


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: comparisons with null return None."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
