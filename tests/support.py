"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.sources import tables
from shelfscope.sources.folders import Folder
from shelfscope.sources.tables import Table

INPUT_TABLES = [table for table in vars(tables).values() if isinstance(table, Table)]


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str | Table, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using a DDL string or an input table's schema."""
    ddl = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def save(data_dir: Path, table: Table, rows: Iterable[tuple]) -> str:
    """Append ``rows`` as a Parquet file to a table in ``data_dir`` and return the table's path."""
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    part_file = path / f"part-{len(list(path.iterdir()))}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(create_arrow_table(table.schema, rows), path / "_incoming")
    (path / "_incoming").rename(part_file)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(table.path(str(data_dir)))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that ``df`` matches the DuckDB result's columns and rows, including duplicates."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df.collect(), cursor.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stopped_at(step: str, after_it: bool = False) -> Iterator[None]:
    """Inject a failure when the wrapped job publishes a folder whose path contains ``step``."""
    original_publish_as = Folder.publish_as

    def publish_with_failure(source: Folder, target: Folder, label: str = "") -> None:
        if step not in target.path or after_it:
            original_publish_as(source, target, label)
        if step in target.path:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Folder, "publish_as", publish_with_failure)
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
