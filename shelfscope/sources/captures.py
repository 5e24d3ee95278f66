"""Read folders of saved pages or screen dumps, with one file per capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract


def read_capture_files(
    spark: SparkSession, folder: str, extension: str = "html"
) -> DataFrame:
    """Read ``folder`` recursively into one row per ``<capture_id>.<extension>`` file.

    Returns ``capture_id``, ``body``, ``n_bytes`` and ``path``; the id is null if the file name is
    not numeric. Files are read as binary, which preserves line breaks and byte order marks, and
    Spark packs many small files into each task.
    """
    files = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension}",
    )
    stem = regexp_extract("path", r"/(-?[0-9]+)\.[^/.]+$", 1)
    return files.select(
        stem.try_cast("bigint").alias("capture_id"),
        col("content").cast("string").alias("body"),
        col("length").alias("n_bytes"),
        "path",
    )
