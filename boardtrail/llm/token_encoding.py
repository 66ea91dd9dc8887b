"""Encode texts as serialized token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from boardtrail.llm.arrays import lengths_to_offsets
from boardtrail.llm.words import classify_bytes, unflatten_bytes, flatten_bytes

_SPACE, _NEWLINE, _UNSURE, _OTHER, _ALPHANUMERIC, _MARK = range(6)
_PUNCTUATION_BYTES = b".,;:!?"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Whitespace before an added token is treated as trailing, so it is split differently from whitespace before a word.
_ADDED_TOKEN_PREFIX = b"<"
_MAX_CACHED_FRAGMENTS = 650_000
_MAX_CACHED_FRAGMENT_BYTES = 32
_FRAGMENTS_PER_CALL = 32


def _classify_byte(byte: int) -> int:
    if byte in b" \n":
        return _SPACE if byte == ord(" ") else _NEWLINE
    if byte < ord(" ") or byte in _SPACE_LEAD_BYTES + _ADDED_TOKEN_PREFIX:
        return _UNSURE
    return (
        _MARK
        if byte in _PUNCTUATION_BYTES
        else _ALPHANUMERIC if bytes([byte]).isalnum() else _OTHER
    )


_CHAR_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Tokenizes texts without adding special tokens, then appends ``end_id``.

    The tokenizer file is read on the driver and broadcast to the executors. Byte-level BPE never merges across
    pre-tokenizer boundaries, so texts are split at a subset of those boundaries and each worker caches the encoded
    fragments. Other tokenizers receive whole texts.
    """

    def __init__(self, spark: SparkSession, file: str, end_id: int):
        definition = Path(file).read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array(end_id, self.id_type).tobytes()
        self._in_fragments = _is_plain_byte_level(json.loads(definition))
        # Workers reuse broadcast values across tasks, so this dictionary also serves as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed ``id_type`` token ids."""
        state = self._shared.value
        if "worker" not in state:
            state["worker"] = _WorkerTokenizer(state["definition"], self.id_type)
        ids = (
            state["worker"].by_fragment(texts)
            if self._in_fragments
            else state["worker"].whole(texts)
        )
        return pc.binary_join_element_wise(ids.cast(pa.binary()), self._end, b"")


class _WorkerTokenizer:
    def __init__(self, definition: str, id_type: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._known = {}
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, self._id_type).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def by_fragment(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        dict_encoded = unflatten_bytes(data, split_points).dictionary_encode()
        fragments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        encodings = list(map(self._known.get, fragments))
        cache_misses = np.array(
            [index for index, ids in enumerate(encodings) if ids is None], int
        )
        for index, ids in zip(
            cache_misses.tolist(),
            self._encode_fragments(dict_encoded.dictionary.take(cache_misses)),
            strict=True,
        ):
            encodings[index] = ids
            if (
                len(self._known) < _MAX_CACHED_FRAGMENTS
                and len(fragments[index]) <= _MAX_CACHED_FRAGMENT_BYTES
            ):
                self._known[fragments[index]] = ids
        ids, bounds = flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(dict_encoded.indices)
        )
        return unflatten_bytes(ids, bounds[np.searchsorted(split_points, offsets)])

    def _encode_fragments(self, fragments: pa.Array) -> np.ndarray:
        """Encode fragments in batches. Tokens have one character per byte, so their lengths locate fragment boundaries."""
        strings = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        for start in range(0, len(strings), _FRAGMENTS_PER_CALL):
            batch = [strings[start : start + _FRAGMENTS_PER_CALL]]
            token_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, self._id_type)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(fragments)[1]
        )
        return unflatten_bytes(ids, bounds * ids.itemsize).to_numpy(
            zero_copy_only=False
        )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the pre-tokenizer always splits and where splitting does not affect its other boundaries.

    These are before a space or on both sides of a newline when a visible character follows, and between an
    alphanumeric character and a punctuation mark.
    """
    char_classes = classify_bytes(data, _CHAR_CLASS_TABLE)
    is_boundary = np.zeros(len(data) + 1, bool)
    current = char_classes[:-1]
    following = char_classes[1:]
    is_boundary[: len(current)] = (current <= _NEWLINE) & (following > _UNSURE)
    is_boundary[1:-1] |= (current == _NEWLINE) & (following > _UNSURE) | (
        current == _ALPHANUMERIC
    ) & (following == _MARK)
    # Don't split before a text's last byte, since its lookahead byte belongs to the next text.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(_is_never_split, definition["added_tokens"]))
    )


def _is_never_split(token: dict) -> bool:
    content = token["content"].encode()
    is_plain = content.isascii() and all(
        _classify_byte(byte) in (_OTHER, _ALPHANUMERIC) for byte in content[1:]
    )
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        content.startswith(_ADDED_TOKEN_PREFIX)
        and is_plain
        and not is_context_sensitive
    )
