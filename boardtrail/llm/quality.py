"""Text quality classifier using boosted trees over language-agnostic, document-level features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from boardtrail.llm.arrays import (
    lengths_to_run_ids,
    reduce_runs,
    find_run_bounds,
    count_by_value,
)
from boardtrail.llm.boosting import BoostedTrees, fit_boosted_trees
from boardtrail.llm.tasks import map_text, lists_to_matrix
from boardtrail.llm.words import Words, classify_bytes, hash_spans, ngram_hashes

# Character classes: lowercase, uppercase, digits, whitespace, newlines, sentence terminators, clause separators, other
# punctuation and non-ASCII bytes. Each byte takes the first matching class, so the last one covers control characters.
_CHAR_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".?!",
    b",;:",
    string.punctuation.encode(),
    bytes(range(128, 256)),
    bytes(range(128)),
]
_CHAR_CLASS_TABLE = bytes(
    next(class_id for class_id, chars in enumerate(_CHAR_CLASSES) if byte in chars)
    for byte in range(256)
)
_TEXT_INDEX_SHIFT = 44


@dataclass(frozen=True)
class QualityClassifier:
    """Boosted trees over ``text_statistics`` features, small enough to serialize with each task."""

    trees: BoostedTrees

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""
        return map_text(
            text_col,
            lambda texts: pa.array(self.trees.predict(text_statistics(texts))),
            "double",
        )


def fit_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 50_000,
    num_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> QualityClassifier:
    """Fit a classifier for ``labels_df.quality`` (0 or 1) on the texts of at most ``sample_rows`` labelled documents.

    Documents are sampled by a hash of ``doc_id``. Null or non-binary labels, null ids, labels without a document and
    documents with conflicting labels are ignored; duplicate rows count once. With no training examples, every text
    scores 0.5.
    """
    mean_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels_df = mean_labels_df.filter("label IN (0, 1)").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = broadcast(
        valid_labels_df.orderBy(xxhash64("doc_id")).limit(sample_rows)
    )
    features_col = map_text(
        "text", lambda texts: pa.array(list(text_statistics(texts))), "array<double>"
    )
    train_df = (
        docs_df.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("doc_id", "label", features_col.alias("row"))
    )
    sample = (
        train_df.groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = lists_to_matrix(sample["row"]) if len(sample) else np.zeros((0, 0))
    return QualityClassifier(
        fit_boosted_trees(
            features, sample["label"].to_numpy(), num_trees, depth, learning_rate
        )
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite features per text, covering size, character classes, word shape and repetition."""
    words = Words.between_spaces(texts)
    word_lengths = words.ends - words.starts
    word_hashes = words.hashes()
    class_ids = classify_bytes(words.data, _CHAR_CLASS_TABLE)
    byte_counts = np.diff(words.offsets)
    divisor = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, values, words.bounds) / divisor

    line_bounds = find_run_bounds(
        np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
    )
    line_hashes = hash_spans(
        words.data, words.starts[line_bounds[:-1]], words.ends[line_bounds[1:] - 1]
    )
    line_counts = np.diff(np.searchsorted(line_bounds, words.bounds))
    return np.column_stack(
        [
            byte_counts,
            words.counts,
            words.counts / np.maximum(line_counts, 1),
            _compute_class_fractions(class_ids, byte_counts),
            _compute_class_fractions(class_ids[words.starts], words.counts),
            _compute_class_fractions(class_ids[words.ends - 1], words.counts),
            mean_per_text(word_lengths),
            mean_per_text(word_lengths**2) - mean_per_text(word_lengths) ** 2,
            *(mean_per_text(word_lengths <= max_length) for max_length in (1, 3, 15)),
            reduce_runs(np.maximum, word_lengths, words.bounds),
            *(
                _compute_repetition_ratios(
                    ngram_hashes(word_hashes, words.bounds, order), words.counts
                )
                for order in (1, 2, 5)
            ),
            _compute_repetition_ratios(line_hashes, line_counts),
        ]
    )


def _compute_class_fractions(class_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items in each character class, given ``counts`` items per text."""
    bin_ids = np.repeat(np.arange(len(counts)) * len(_CHAR_CLASSES), counts)
    bin_ids += class_ids
    class_counts = np.bincount(
        bin_ids, minlength=len(counts) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    return class_counts / np.maximum(counts, 1)[:, None]


def _compute_repetition_ratios(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fractions of each text's ``counts`` items that repeat any earlier item and the most frequent item."""
    keys, frequencies = count_by_value(
        lengths_to_run_ids(counts) << _TEXT_INDEX_SHIFT
        | (hashes >> 64 - _TEXT_INDEX_SHIFT).view(np.int64)
    )
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1) << _TEXT_INDEX_SHIFT)
    repeat_counts = [
        reduce_runs(ufunc, frequencies - 1, bounds) for ufunc in (np.add, np.maximum)
    ]
    return np.column_stack(repeat_counts) / np.maximum(counts, 1)[:, None]
