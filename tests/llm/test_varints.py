"""Round-trip tests for varint encoding of integer list columns."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from boardtrail.llm.arrays import lengths_to_offsets
from boardtrail.llm.varints import from_varints, to_varints


def encode_lists(int_lists):
    values = np.array([value for row in int_lists for value in row], np.uint64)
    return to_varints(values, lengths_to_offsets([len(row) for row in int_lists]))


def test_small_values_encode_compactly():
    assert encode_lists([[0, 127], [], [128, 300]]).to_pylist() == [
        b"\x00\x7f",
        b"",
        b"\x80\x01\xac\x02",
    ]


@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
@example([[2**bits - 1 for bits in range(65)], [], [2**bits for bits in range(64)]])
def test_lists_round_trip_after_reordering_and_chunking(int_lists):
    reordered = pa.array(encode_lists(int_lists).to_pylist()[::-1], pa.binary())
    values, offsets = from_varints(pa.chunked_array([reordered[:1], reordered[1:]]))
    assert [
        values[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == int_lists[::-1]
