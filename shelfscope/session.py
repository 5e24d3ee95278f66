"""Spark session setup, shared storage for intermediate results, and concurrent actions."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("shelfscope")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Where it is unset, a single-process session gets a temporary folder that lasts as long as the
    process. A cluster does not, because its executors could not read each other's files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="shelfscope-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for the outputs of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a scan or a materialized table."""
    return df.rdd.getNumPartitions()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, where it survives executor loss.

    Use for data that is expensive to compute and read by several branches, such as parsed pages.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but writes Parquet. Use for iterative and multi-pass jobs.

    Catalyst sees the table's actual size, whereas a checkpoint keeps its plan's size estimate,
    which repeated joins multiply until the planner stalls. Upstream shuffle files are deleted
    immediately, so a job only needs disk space for its largest pass rather than for all passes.
    """
    return _write_and_reload(df, new_scratch_folder(df.sparkSession, "table"))


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize_as_table`` variant whose intermediate tables are deleted on exit."""
    with Folder(spark, get_shared_folder(spark)).staging() as folder:
        yield lambda df: _write_and_reload(df, f"{folder.path}/{uuid.uuid4().hex}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If one fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
