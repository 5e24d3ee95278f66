"""Crash-safe, versioned output tables.

Each write creates a new version folder that becomes visible only once it has a commit marker.
Commits are atomic for readers, even on file systems without atomic rename, and published versions
are never modified or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, xxhash64

from shelfscope.operators.keyed import latest_per_key, merge_upsert, union_all
from shelfscope.sources.folders import Folder

# Use RFC 4180 quoting and disable trimming so that any string round-trips.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Write null fields explicitly, and fail on malformed records and corrupt or missing files.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}
_FORMAT_OPTIONS: Mapping[str, Mapping[str, str]] = {
    "parquet": {},
    "csv": CSV_OPTIONS,
    "json": JSON_OPTIONS,
}

_VERSION_FOLDER_PATTERN = re.compile(r"version=([0-9]+)")

# The label of a snapshot that supersedes earlier versions, and the tombstone column for deletes.
_FULL_SNAPSHOT_LABEL = "whole"
_REMOVED = "_removed"


class VersionedTable:
    """A table stored as one folder per write: ``version=0``, ``version=1`` and so on.

    Use ``read`` to treat each version as a snapshot, or ``read_all`` for an append-only log.
    ``schema`` is required for CSV and JSON, and to read a table that has no versions yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first.

        Raises ``ValueError`` if the folder has visible entries other than versions, so that a
        wrong path is not mistaken for an empty table.
        """
        committed = set(self._folder.published())
        return [
            version for version in self._numbers() if f"version={version}" in committed
        ]

    def label(self, version: int) -> str:
        """Return the label that ``version`` was published with."""
        return (self._folder / f"version={version}").label()

    def labelled(self, label: str) -> int | None:
        """Return the latest version with this label, or ``None``."""
        return next(
            (v for v in reversed(self.versions()) if self.label(v) == label), None
        )

    def since_label(self, prefix: str) -> list[int]:
        """Return the latest version whose label starts with ``prefix`` and all later versions.

        Returns all versions if no label matches.
        """
        versions = self.versions()
        matches = (
            v for v in reversed(versions[1:]) if self.label(v).startswith(prefix)
        )
        start_version = next(matches, 0)
        return [version for version in versions if version >= start_version]

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest (empty if nothing has been published)."""
        versions = self.versions()
        if version is not None and version not in versions:
            raise FileNotFoundError(
                f"{self._folder.path} has no complete version {version}"
            )
        return self.read_all(versions[-1:] if version is None else [version]).drop(
            "version"
        )

    def read_all(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, by default all, with a ``version`` column."""
        versions = self.versions() if versions is None else versions
        if not versions:
            if self._schema is None:
                raise FileNotFoundError(f"nothing was published in {self._folder.path}")
            return _create_empty_df(self._spark, f"{self._schema}, version int")
        reader = _build_reader(self._spark, self._format, self._schema)
        paths = [f"{self._folder.path}/version={version}" for version in versions]
        return reader.option("basePath", self._folder.path).load(paths)

    def publish(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> int:
        """Write ``df`` as the next version and return its number."""
        return self.publish_files(
            lambda path: _write(df, path, self._format, partition_by), label
        )

    def publish_batch(self, df: DataFrame, batch_no: int) -> None:
        """Publish a micro-batch, unless it is a replay of the last published batch."""
        label = f"batch {batch_no}"
        if label not in map(self.label, self.versions()[-1:]):
            self.publish(df, label)

    def publish_files(self, write_files: Callable[[str], None], label: str = "") -> int:
        """Call ``write_files`` with a staging path, publish its output and return the version."""
        version = self.next_version()
        with self._folder.staging() as staging:
            write_files(staging.path)
            staging.publish_as(self._folder / f"version={version}", label)
        return version

    def next_version(self) -> int:
        """Return the next version number. Numbers of uncommitted versions are not reused."""
        return max(self._numbers(), default=-1) + 1

    def _numbers(self) -> list[int]:
        matches = {
            name: _VERSION_FOLDER_PATTERN.fullmatch(name)
            for name in self._folder.names()
        }
        invalid = [name for name, match in matches.items() if not match]
        if invalid:
            raise ValueError(
                f"{self._folder.path} is not a versioned table: it holds {invalid[0]}"
            )
        return sorted(int(match[1]) for match in matches.values())


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, updated by upserts.

    An upsert writes only the changed rows as a delta version, so its cost scales with the change
    rather than the table. Periodically it compacts the table into a full snapshot instead. Reads
    merge later deltas into the latest snapshot, which is not shuffled while the deltas are small.
    """

    WHOLE_EVERY = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._log = VersionedTable(spark, path, f"{schema}, {_REMOVED} boolean")
        self._keys = keys

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return bool(self._log.versions())

    def upsert(self, changes: DataFrame, deletes: DataFrame | None = None) -> int:
        """Atomically upsert ``changes`` and delete the keys in ``deletes``.

        Keys must be unique across both inputs. Returns the number of keys; if that is 0, nothing
        is written. The inputs are evaluated more than once, so they should be materialized.
        """
        if deletes is not None:
            changes = union_all(
                changes, deletes.select(*self._keys, lit(True).alias(_REMOVED))
            )
        n_keys = changes.count()
        if (
            n_keys
            and len(self._log.since_label(_FULL_SNAPSHOT_LABEL)) >= self.WHOLE_EVERY
        ):
            self._log.publish(
                merge_upsert(self.read(), changes, self._keys), _FULL_SNAPSHOT_LABEL
            )
        elif n_keys:
            self._log.publish(changes)
        return n_keys

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        versions = self._log.since_label(_FULL_SNAPSHOT_LABEL)
        df = self._log.read_all(versions[:1])
        if delta_versions := versions[1:]:
            changes = latest_per_key(
                self._log.read_all(delta_versions), self._keys, ["version"]
            )
            df = merge_upsert(df, changes, self._keys)
        return df.filter(isnull(_REMOVED)).drop("version", _REMOVED)


class DailyTable:
    """A Parquet table partitioned by date to allow partition pruning.

    Each partition holds versions, which either append to it or overwrite it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_col: str = "list_date"
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._columns = _create_empty_df(spark, schema).columns
        self._day = date_col

    def days(self) -> list[str]:
        """Return the partition dates that have committed data, as YYYY-MM-DD."""
        return [
            day for day in self._days_in(self._folder) if self._versions(day).versions()
        ]

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table does not exist."""
        paths = [
            f"{self._folder.path}/{self._day}={day}/version={version}"
            for day in self._days_in(self._folder)
            for version in self._versions(day).since_label(_FULL_SNAPSHOT_LABEL)
        ]
        if not paths:
            return _create_empty_df(self._spark, self._schema)
        reader = _build_reader(self._spark, "parquet", self._schema)
        return (
            reader.option("basePath", self._folder.path)
            .load(paths)
            .select(*self._columns)
        )

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df``. If ``label`` is given, skip the partitions that already have it."""
        self._publish_days(
            df, lambda day: label if not label or self._lacks(day, label) else None
        )

    def replace_days(self, df: DataFrame, ranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, skipping those whose content is unchanged.

        ``df`` is evaluated twice. Set ``ranged`` if it is already range-partitioned by date, to
        write it without a shuffle.
        """
        digests = df.groupBy(col(self._day).cast("string")).agg(
            content_digest(self._columns)
        )
        labels = {
            day: f"{_FULL_SNAPSHOT_LABEL} {digest}" for day, digest in digests.collect()
        }
        changed_days = [
            day for day, label in labels.items() if self._last_label(day) != label
        ]
        if changed_days:
            self._publish_days(
                df.filter(col(self._day).isin(changed_days)), labels.get, ranged
            )

    def _publish_days(
        self,
        df: DataFrame,
        get_label: Callable[[str], str | None],
        ranged: bool = False,
    ) -> None:
        """Stage all partitions in one job and publish each unless ``get_label`` returns None."""
        with self._folder.staging() as staging:
            if ranged:
                df.select(*self._columns).write.parquet(
                    staging.path, partitionBy=self._day
                )
            else:
                _write(df.select(*self._columns), staging.path, "parquet", [self._day])
            for day in self._days_in(staging):
                name, version = f"{self._day}={day}", self._versions(day).next_version()
                if (label := get_label(day)) is not None:
                    (staging / name).publish_as(
                        self._folder / f"{name}/version={version}", label
                    )

    def _days_in(self, folder: Folder) -> list[str]:
        prefix = f"{self._day}="
        return [
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ]

    def _versions(self, day: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder.path}/{self._day}={day}")

    def _lacks(self, day: str, label: str) -> bool:
        return self._versions(day).labelled(label) is None

    def _last_label(self, day: str) -> str | None:
        partition = self._versions(day)
        return next(map(partition.label, partition.versions()[-1:]), None)


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for a checksum of ``columns`` that ignores row order."""
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38)")
    return concat_ws("-", count("*"), F.abs(F.sum(row_hash)))


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and read it back."""
    table = VersionedTable(
        df.sparkSession, path, df.schema.toNullable().toDDL(), file_format
    )
    return table.read_all([table.publish(df)]).drop("version")


def _write(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str]
) -> None:
    # Rebalance to avoid small files and to split large partitions across tasks.
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write
    writer = writer.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    writer.save(path, partitionBy=list(partition_by) or None)


def _build_reader(
    spark: SparkSession, file_format: str, schema: str | None
) -> DataFrameReader:
    reader = spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    if file_format == "csv":
        # By default a quoted empty string would be read as null, like an empty field.
        reader = reader.option("nullValue", "\0")
    return reader.schema(schema) if schema else reader


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
