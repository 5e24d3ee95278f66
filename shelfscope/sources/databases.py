"""Read and upsert SQL database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


class SqlTable:
    """A database table that can be used in place of a ``KeyedTable``.

    ``options`` are Spark JDBC options, such as ``user``, ``password`` and
    ``createTableColumnTypes``. ``column_names`` maps DataFrame columns to database columns; if
    given, only those are written. ``connections`` limits the number of concurrent JDBC tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        keys: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        column_names: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._table = table
        self._keys = keys
        self._options = dict(options or {})
        self._column_names = dict(column_names or {})
        self._connections = connections

    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the table, pushing filters and column pruning down to the database.

        If ``split_by`` names an integer column, the read is range-partitioned on that column.
        """
        reader = self._spark.read.format("jdbc").options(
            **{"fetchsize": "10000", **self._options},
            url=self._url,
            dbtable=self._table,
        )
        if split_by:
            partition_col = self._column_names.get(split_by, split_by)
            lower_bound, upper_bound = self._bounds(partition_col)
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_col,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self._connections,
                )
        column_renames = {db_name: name for name, db_name in self._column_names.items()}
        return reader.load().withColumnsRenamed(column_renames)

    def upsert(self, changes: DataFrame, deletes: DataFrame | None = None) -> int:
        """Atomically upsert ``changes`` and delete the keys in ``deletes``.

        Executors load the rows in parallel into staging tables created for this call. The rows are
        deduplicated (a retried task writes its rows again) and then applied in one transaction.
        Returns the number of keys submitted for upsert or deletion.
        """
        if not self._keys:
            raise ValueError(f"an upsert into {self._table} needs its key columns")
        deletes = changes.limit(0) if deletes is None else deletes
        n_keys = changes.count() + deletes.count()
        if not n_keys:
            return 0
        write_cols = list(self._column_names) or changes.columns
        upserts = changes.select(*write_cols).withColumnsRenamed(self._column_names)
        db_keys = [self._column_names.get(key, key) for key in self._keys]
        with ExitStack() as stack:
            load_table, staging_table, delete_table = (
                stack.enter_context(self._work_table(upserts)) for _ in range(3)
            )
            self._write(upserts, load_table, "append")
            self._write(
                deletes.select(*self._keys).toDF(*db_keys), delete_table, "append"
            )
            self._execute(
                f"INSERT INTO {staging_table} SELECT DISTINCT * FROM {load_table}"
            )
            self._execute(
                build_upsert_statement(
                    self._url, self._table, staging_table, upserts.columns, db_keys
                ),
                build_delete_statement(self._url, self._table, delete_table, db_keys),
            )
        return n_keys

    def _bounds(self, column: str) -> tuple[int | None, int | None]:
        quoted_col = _quote_identifier(self._url, column)
        query = f"SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {self._table}"
        bounds = self._spark.read.load(
            format="jdbc", url=self._url, query=query, **self._options
        )
        return tuple(
            bounds.select(
                *(col(name).cast("bigint") for name in bounds.columns)
            ).first()
        )

    @contextmanager
    def _work_table(self, template_df: DataFrame) -> Iterator[str]:
        name = f"upsert_{uuid.uuid4().hex}"
        self._write(template_df.limit(0), name, "error")
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self._connections),
            **self._options,
        }
        df.write.jdbc(self._url, table, mode, options)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def build_upsert_statement(
    url: str,
    table: str,
    staging_table: str,
    columns: Sequence[str],
    keys: Sequence[str],
) -> str:
    """Build SQL to upsert ``staging_table`` into ``table``, in MySQL syntax or standard MERGE."""
    quoted_cols = [_quote_identifier(url, column) for column in columns]
    quoted_keys = [_quote_identifier(url, key) for key in keys]
    values = ", ".join(f"s.{name}" for name in quoted_cols)
    updates = [f"{name} = s.{name}" for name in quoted_cols if name not in quoted_keys]
    if _is_mysql(url):
        return (
            f"INSERT INTO {table} ({', '.join(quoted_cols)}) SELECT {values} FROM {staging_table} s "
            f"ON DUPLICATE KEY UPDATE {', '.join(f'{table}.{update}' for update in updates)}"
        )
    join_condition = " AND ".join(f"t.{name} = s.{name}" for name in quoted_keys)
    return (
        f"MERGE INTO {table} t USING {staging_table} s ON {join_condition} "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(updates)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_cols)}) VALUES ({values})"
    )


def build_delete_statement(
    url: str, table: str, staging_table: str, keys: Sequence[str]
) -> str:
    """Build SQL to delete the rows of ``table`` whose key is in ``staging_table``."""
    quoted_keys = (_quote_identifier(url, key) for key in keys)
    join_condition = " AND ".join(f"{table}.{name} = s.{name}" for name in quoted_keys)
    return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"


def _is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def _quote_identifier(url: str, name: str) -> str:
    quote = "`" if _is_mysql(url) else '"'
    return quote + name.replace(quote, quote * 2) + quote
