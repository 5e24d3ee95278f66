"""Tests for array packing, batch slicing and key grouping."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import batches
from shelfscope.llm.ngrams import SortedKeyGroups


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300))))
def test_array_compression_round_trip(arrays):
    compressed = batches.compress_arrays(
        *(np.array(values, np.uint64) for values in arrays)
    )
    assert [array.tolist() for array in batches.decompress_arrays(compressed)] == arrays


@pytest.mark.parametrize("width", [1, 6])
def test_packed_arrays_round_trip_values_exceeding_width(width):
    values = np.uint64([0, 254, 255, 256, 7, 2**48 - 2, 2**48 - 1, 2**64 - 1])
    encoded = batches.encode_packed_arrays(values, np.array([0, 2, 5, 8]), width)
    decoded, offsets = batches.decode_packed_arrays(
        pa.chunked_array([encoded[:1], encoded[1:]]), width
    )
    assert (decoded.tolist(), offsets.tolist()) == (values.tolist(), [0, 2, 5, 8])


def test_keys_differing_only_in_low_bits_are_grouped_separately():
    groups = SortedKeyGroups(np.uint64([3, 1, 3, 2**63, 1, 3]))
    totals = groups.sums(np.ones(6, bool))
    assert (groups.distinct.tolist(), totals.tolist()) == ([1, 3, 2**63], [2, 3, 1])
    assert groups.spread(totals, less_within=np.arange(6) // 3).tolist() == [
        1,
        1,
        1,
        0,
        1,
        2,
    ]


def test_slices_cover_all_values_with_bounded_size():
    texts = pa.array(["aaa", None, "", "b" * 50, "cc", "dddd", "ee"] * 3)
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in batches.iter_slices(texts, 10)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in chunks)
    assert list(batches.iter_slices(texts[:0], 10)) == []
