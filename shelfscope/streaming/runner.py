"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.session import work_tables


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_path: str,
    poll_seconds: int | None,
) -> None:
    """Call ``write_batch`` on each micro-batch of new or updated rows until the query terminates.

    Each batch is materialized during the call, so rereading it does not repeat state updates.
    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with work_tables(batch_df.sparkSession) as materialize:
            write_batch(materialize(batch_df), batch_no)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_path}/checkpoint")
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    writer.start().awaitTermination()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, from the first micro-batch that contains the key.

    Streaming deduplication shuffles every row, which would send all duplicates of a hot key to one
    task. To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "place", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
