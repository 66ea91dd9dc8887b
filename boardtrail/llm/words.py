"""Vectorized word tokenization using Arrow buffer offsets, to avoid allocating a Python string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardtrail.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    hash_integers,
)

SPACES = b" \t\n\x0b\f\r"

_NOT_SPACE = bytes(byte not in SPACES for byte in range(256))
_LETTER = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    Text ``t`` begins at ``data[offsets[t]]`` and is followed by a newline.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalizing them."""
        return cls._runs_of(_NOT_SPACE, texts)

    @classmethod
    def of_letters(cls, texts: pa.Array, digits: bool = False) -> Words:
        """Extract lowercased runs of Unicode letters and combining marks, optionally including digits."""
        non_ascii_separators = (
            r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), non_ascii_separators, " "
        )
        return cls._runs_of(_LETTER_OR_DIGIT if digits else _LETTER, normalized)

    @classmethod
    def _runs_of(cls, word_byte_table: bytes, texts: pa.Array) -> Words:
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        edges = np.flatnonzero(
            np.diff(classify_bytes(data, word_byte_table).view(bool), prepend=False)
        )
        starts, ends = edges.reshape(-1, 2).T.copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``. This is the inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    windows = sliding_uint64_windows(data)
    lengths = ends - starts
    hashes = hash_integers(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    chunk_starts = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    remaining = np.repeat(ends[long_spans], extra_chunks) - chunk_starts
    chunk_hashes = hash_integers(
        (windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
    )
    return hashes


def lag_within_text(
    values: np.ndarray, bounds: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1)
    shifted[bounds[bounds < len(values)]] = fill_value
    return shifted


def ngram_hashes(hashes: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram of length ``order`` ending at each word. Texts are left-padded."""
    ngrams = hashes
    for _ in range(order - 1):
        ngrams = lag_within_text(ngrams, bounds, 0) * GOLDEN_GAMMA + hashes
    return hash_integers(ngrams)
