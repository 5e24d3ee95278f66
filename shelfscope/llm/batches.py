"""Arrow utilities for size-bounded batching and binary serialization of integer arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]

PACKED_ARRAY_TYPE = "struct<narrow binary, wide binary>"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 1 MB, unless a size is already configured.

    Spark's default of 64 MB allocates large off-heap buffers, which accumulate after being freed.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_BYTES)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split and merge record batches so that each holds about ``size`` bytes of ``text``."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"], size // 8):
            pending.append(batch[row_slice])
            if sum(part["text"].nbytes for part in pending) >= size:
                merged, pending = pa.concat_batches(pending), []
                yield merged
    if pending:
        yield pa.concat_batches(pending)


def iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or list elements, plus at most one oversized value."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy() + 1) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def apply_kernel(
    values: Column, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Run a kernel as an Arrow UDF on about 1 MB of values at a time, creating it once per task."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in iter_slices(batch, 2 * _BATCH_BYTES):
                yield kernel(batch[row_slice])

    configure_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not copy it into filters and run it twice.
    return arrow_udf(evaluate, result_type).asNondeterministic()(values)


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers.

    Each array is byte-shuffled (all first bytes, then all second bytes and so on), which lets the
    entropy coder exploit the mostly zero high bytes of small values.
    """
    frames = []
    for array in arrays:
        downcast = array.astype(np.min_scalar_type(int(array.max(initial=0))))
        byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
        frame = zstandard.compress(
            bytes([downcast.itemsize]) + byte_planes.tobytes(), 1
        )
        frames += [len(frame).to_bytes(4), frame]
    return b"".join(frames)


def decompress_arrays(compressed: bytes) -> Iterator[np.ndarray]:
    """Yield the arrays passed to ``compress_arrays``, each in the smallest unsigned dtype."""
    end = 0
    while end < len(compressed):
        start = end + 4
        end = start + int.from_bytes(compressed[end:start])
        data = zstandard.decompress(compressed[start:end])
        byte_planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
        yield np.stack(byte_planes, axis=1).ravel().view(f"u{data[0]}")


def encode_packed_arrays(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> pa.Array:
    """Encode the 64-bit ``values`` between consecutive ``offsets`` as ``PACKED_ARRAY_TYPE`` rows.

    Each value takes ``width`` bytes, plus eight more if it overflows. Unlike ``compress_arrays``,
    this has no per-row overhead, so it stays fast with nearly as many rows as values.
    """
    values = values.view(np.uint64)
    sentinel = (1 << 8 * width) - 1
    narrow = (
        np.minimum(values, sentinel).view(np.uint8).reshape(-1, 8)[:, :width].copy()
    )
    wide_idx = np.flatnonzero(values >= sentinel)
    fields = _to_binary_array(narrow, offsets * width), _to_binary_array(
        values[wide_idx], np.searchsorted(wide_idx, offsets) * 8
    )
    return pa.StructArray.from_arrays(fields, ["narrow", "wide"])


def decode_packed_arrays(
    packed: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_packed_arrays`` into unsigned values and their offsets."""
    narrow, wide = packed.flatten()
    offsets = np.append(0, np.cumsum(pc.binary_length(narrow).to_numpy())) // width
    padded = np.zeros((offsets[-1], 8), np.uint8)
    padded[:, :width] = np.frombuffer(b"".join(narrow.to_numpy()), np.uint8).reshape(
        -1, width
    )
    values = padded.view(np.uint64).ravel()
    values[values == (1 << 8 * width) - 1] = np.frombuffer(
        b"".join(wide.to_numpy()), np.uint64
    )
    return values, offsets


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
