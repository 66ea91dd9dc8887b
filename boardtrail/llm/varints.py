"""Vectorized varint (unsigned LEB128) encoding for columns of non-negative integer lists.

Each byte stores seven bits, least significant first, with the continuation bit set on all but an integer's last byte.
There is no per-list header or function call, so many short lists cost about as much as one long one.
"""

import numpy as np
import pyarrow as pa

from boardtrail.llm.arrays import lengths_to_offsets
from boardtrail.llm.words import unflatten_bytes, flatten_bytes

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _PAYLOAD_BITS


def to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each slice of ``values`` delimited by ``bounds`` as one binary value."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for shift in range(
        _PAYLOAD_BITS, int(remaining.max(initial=0)).bit_length(), _PAYLOAD_BITS
    ):
        widths += remaining >= 1 << shift
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining >= _CONTINUATION_BIT
        data[positions] = remaining.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        remaining = remaining.compress(has_more) >> _PAYLOAD_BITS
        positions = positions.compress(has_more) + 1
    return unflatten_bytes(data, offsets[bounds])


def from_varints(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_varints`` into a flat uint64 array and the bounds of each list."""
    data, offsets = flatten_bytes(
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    )
    last_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[last_positions].astype(np.uint64)
    widths = np.diff(last_positions, prepend=-1)
    for i in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > i)
        values[pending] = (
            values[pending] << _PAYLOAD_BITS
            | data[last_positions[pending] - i] - _CONTINUATION_BIT
        )
    return values, np.searchsorted(last_positions, offsets)
