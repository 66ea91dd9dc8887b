"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match-first tokenization runs as an automaton over a vocabulary trie. Each node stores a failure link,
where matching resumes after a mismatch, and the number of tokens emitted by following that link. See Song et al.,
"Fast WordPiece Tokenization" (2021).
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column

from boardtrail.llm.arrays import reduce_runs
from boardtrail.llm.tasks import map_text
from boardtrail.llm.words import SPACES, classify_bytes, unflatten_bytes, flatten_bytes

_START, _RESUME, _STUCK = 0, 1, -1
_SPACE, _LETTER, _SIGN = range(3)
_CHAR_CLASS_TABLE = bytes(
    _SPACE if b in SPACES else _SIGN if chr(b) in string.punctuation else _LETTER
    for b in range(256)
)
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_SMALL_BATCH_WORDS = 32
_BATCH_BYTES = 1 << 21
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class WordPieceCounter:
    """A token-counting automaton built from a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        children, terminal_nodes = [{}, {}], set()
        for root, pieces in ((_START, initial_pieces), (_RESUME, continuation_pieces)):
            for piece in filter(None, pieces):
                node = root
                for byte in piece.encode():
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                terminal_nodes.add(node)
        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._edge_index = pd.Index(self._edges.keys(), dtype=np.int64)
        self._edge_ends = np.array([*self._edges.values(), _STUCK])
        self._failures, self._pops = _build_failure_links(children, terminal_nodes)

    @classmethod
    def from_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> WordPieceCounter:
        """Build a counter from a WordPiece vocabulary whose continuation pieces start with ``continuation_prefix``."""
        vocabulary = list(pieces)
        continuation_pieces = [
            piece.removeprefix(continuation_prefix)
            for piece in vocabulary
            if piece.startswith(continuation_prefix)
        ]
        return cls(
            [
                piece
                for piece in vocabulary
                if not piece.startswith(continuation_prefix)
            ],
            continuation_pieces,
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> WordPieceCounter:
        """Build a counter from a SentencePiece model's non-special pieces. Single characters match anywhere in a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(index)
            for index in range(len(model))
            if not any(check(index) for check in special_checks)
        ]
        initial_pieces = [
            piece.removeprefix(_WORD_START)
            for piece in pieces
            if piece[0] == _WORD_START or len(piece) == 1
        ]
        return cls(
            initial_pieces, [piece for piece in pieces if piece[0] != _WORD_START]
        )

    def count(self, text: Column | str) -> Column:
        """Return a struct column with each text's ``n_words``, ``n_tokens`` and ``n_unknown`` counts.

        Words are split on whitespace, and each punctuation mark is a separate word. Case is preserved. A word that
        cannot be tokenized counts as one unknown token, and there is no maximum word length. All counts are 0 for null
        or blank text.
        """
        return map_text(
            text,
            self._count,
            f"struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>",
            _BATCH_BYTES,
        )

    def piece_counts(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each non-empty word, or 0 if it cannot be tokenized.

        Matching is vectorized across words until only a few remain. Those, the longest, are finished individually.
        """
        data, bounds = flatten_bytes(
            pc.binary_join_element_wise(words.cast(pa.binary()), b"", b"\xff")
        )
        results = np.zeros(len(words), np.int64)
        word_ids = np.arange(len(words))
        positions = bounds[:-1]
        nodes = np.full(len(words), _START)
        counts = np.zeros(len(words), np.int64)
        while len(word_ids) > _SMALL_BATCH_WORDS:
            children = self._edge_ends[
                self._edge_index.get_indexer(nodes << 8 | data[positions])
            ]
            has_edge = children != _STUCK
            counts = counts + np.where(has_edge, 0, self._pops[nodes])
            positions = positions + has_edge
            nodes = np.where(has_edge, children, self._failures[nodes])
            is_complete = (nodes == _RESUME) & (data[positions] == 0xFF)
            results[word_ids[is_complete]] = counts[is_complete]
            active = np.flatnonzero(~is_complete & (nodes != _STUCK))
            word_ids = word_ids[active]
            positions = positions[active]
            nodes = nodes[active]
            counts = counts[active]
        for word_id, position, node, count in zip(
            word_ids, positions, nodes.tolist(), counts, strict=True
        ):
            results[word_id] = self._finish(
                data[position : bounds[word_id + 1]].tobytes(), node, count
            )
        return results

    def _finish(self, remaining: bytes, node: int, count: int) -> int:
        """Finish counting one word. No edge matches the 0xFF sentinel, so failure links pop the final pieces there."""
        for byte in remaining:
            while (child := self._edges.get(node << 8 | byte)) is None:
                if node == _RESUME and byte == 0xFF:
                    return count
                count = count + self._pops[node]
                node = int(self._failures[node])
                if node == _STUCK:
                    return 0
            node = child
        return 0

    def _count(self, texts: pa.Array) -> pa.Array:
        words, bounds = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        counts = self.piece_counts(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        sums = [
            reduce_runs(np.add, values, bounds, np.int64)
            for values in (np.maximum(counts, 1), counts == 0)
        ]
        return pa.StructArray.from_arrays([np.diff(bounds), *sums], _COUNT_COLUMNS)


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's failure link (the suffix left after popping its longest matching pieces) and pop count."""
    failures = [_STUCK] * len(children)
    pops = [0] * len(children)
    queue = deque([_START, _RESUME])
    while queue:
        parent = queue.popleft()
        for byte, child in children[parent].items():
            queue.append(child)
            if child in terminal_nodes:
                failures[child], pops[child] = _RESUME, 1
                continue
            node, pop_count = failures[parent], pops[parent]
            while node != _STUCK and byte not in children[node]:
                node, pop_count = failures[node], pop_count + pops[node]
            if node != _STUCK:
                failures[child], pops[child] = children[node][byte], pop_count
    return np.array(failures), np.array(pops)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offsets into that array."""
    padded = pc.replace_substring_regex(texts, r"[^\x00-\x7F\PP]", r" \0 ")
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(padded, r"[^\x00-\x7F\PZ]", " ")
    )
    char_classes = classify_bytes(data, _CHAR_CLASS_TABLE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
        char_classes[1:] == _SIGN
    )
    is_boundary[offsets] = True
    split_points = np.flatnonzero(is_boundary)
    is_word = char_classes[split_points[:-1]] != _SPACE
    return unflatten_bytes(data, split_points).filter(is_word), np.searchsorted(
        split_points[:-1][is_word], offsets
    )
