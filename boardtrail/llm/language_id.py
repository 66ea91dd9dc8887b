"""Word-based language identification with backoff to character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored by
the mean over its longest character n-grams seen in any language. See Jauhiainen et al., "HeLI, a Word-Based Backoff
Method for Language Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    collect_set,
    count_distinct,
    desc,
    sort_array,
    xxhash64,
)

from boardtrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    reduce_runs,
    softmax,
)
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_text,
    rebatch_by_bytes,
    sanitize_text,
)
from boardtrail.llm.words import Words, hash_spans
from boardtrail.operators.relational import top_per_key
from boardtrail.session import create_small_df

UNDETERMINED = "und"

_WORD_ORDER = 0
# Pseudo-count for features unseen in a language, relative to the largest language's sample.
_UNSEEN_COUNT = 0.1
_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with sparse feature weights, sorted by key.

    Feature ``keys[i]`` adds ``gains[i]`` to the log score of ``languages[speakers[i]]``.
    """

    languages: list[str]
    log_priors: np.ndarray
    keys: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray
    longest_gram: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` of the full text and its probability, ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no training data. Text
        with only unseen letters gets the most frequent language. Ties go to the first language in code point order.
        """
        return map_text(
            text, self._predict, "struct<lang: string, score: double>", _BATCH_BYTES
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_ids = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            words = Words.of_letters(texts)
            indices, inverse = _deduplicate_words(words)
            scores = [
                reduce_runs(np.add, col[inverse], words.bounds)
                for col in self._word_scores(words, indices).T
            ]
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = softmax(np.column_stack(scores) + self.log_priors)[
                has_letter
            ]
            lang_ids[has_letter], confidence[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(confidence)], ["lang", "score"]
        )

    def _word_scores(self, words: Words, indices: np.ndarray) -> np.ndarray:
        num_langs = len(self.languages)
        scores = np.zeros((len(indices), num_langs))
        unseen = np.arange(len(indices))
        for order in (_WORD_ORDER, *range(self.longest_gram, 0, -1)):
            word_ids, keys = _extract_features(words, indices[unseen], order)
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            starts = np.searchsorted(self.keys, unique_keys)[inverse]
            hits = np.searchsorted(self.keys, unique_keys, "right")[inverse] - starts
            entries = concat_ranges(starts, hits)
            known_counts = np.bincount(word_ids, hits > 0, len(unseen))
            flat_indices = (
                np.repeat(word_ids, hits) * num_langs + self.speakers[entries]
            )
            sums = np.bincount(
                flat_indices, self.gains[entries], len(unseen) * num_langs
            ).reshape(-1, num_langs)
            scores[unseen] = sums / np.maximum(known_counts, 1)[:, None]
            unseen = unseen[known_counts == 0]
        return scores


def fit_language_identifier(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    features_per_order: int = 250_000,
    max_order: int = 5,
) -> LanguageIdentifier:
    """Fit a language identifier on the ``text`` and ``lang`` columns of a bounded sample of ``labelled``.

    The sample contains up to ``texts_per_language`` distinct, untruncated texts per language, selected by hash.
    Regardless of text length, the model stores at most ``features_per_order`` words, and as many n-grams of each
    order, per language. Rows with a null language or a null or empty text are ignored, and texts are deduplicated.
    """
    rows = labelled.filter("lang IS NOT NULL AND text != ''")
    rows = rows.select(
        F.col("lang").cast("string"), xxhash64("text").alias("draw"), sanitize_text()
    )
    sizes = dict(sorted(rows.groupBy("lang").agg(count_distinct("draw")).collect()))
    sample = _sample_per_language(rows, sizes, texts_per_language)

    schema = "speaker int, order int, key bigint, count double"
    partial_counts = map_batches(
        sample, lambda batches: _count_features(batches, max_order), schema
    )
    counts = partial_counts.groupBy("speaker", "order", "key").agg(
        F.sum("count").alias("count")
    )
    counts = counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("speaker", "order"))
    )
    order_by = [desc("count"), F.col("key")]
    table = (
        top_per_key(counts, ["speaker", "order"], order_by, features_per_order, "place")
        .drop("place")
        .toArrow()
    )
    lang_ids, orders, keys, feature_counts, totals = (
        column.to_numpy() for column in table.columns
    )

    max_totals = np.zeros(max_order + 1)
    np.maximum.at(max_totals, orders, totals)
    gains = np.log(feature_counts / totals * max_totals[orders] / _UNSEEN_COUNT).astype(
        np.float32
    )
    sort_order = np.lexsort((lang_ids, keys.view(np.uint64)))
    return LanguageIdentifier(
        languages=list(sizes),
        log_priors=np.log(list(sizes.values())),
        keys=keys.view(np.uint64)[sort_order],
        speakers=lang_ids[sort_order],
        gains=gains[sort_order],
        longest_gram=max_order,
    )


def _sample_per_language(
    rows: DataFrame, sizes: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` texts with the smallest hash (``draw``) per language. ``speaker`` is the language index.

    Hashes are uniform, so each language's size gives a cutoff that retains a few times ``limit`` texts. Only those
    texts are ranked.
    """

    def filter_by_hash(max_hashes: list[int]) -> DataFrame:
        cutoffs = zip(sizes, range(len(sizes)), max_hashes, strict=True)
        cutoffs_df = create_small_df(
            rows.sparkSession, cutoffs, "lang string, speaker int, last_draw bigint"
        )
        return rows.join(broadcast(cutoffs_df), "lang").filter("draw <= last_draw")

    candidates = filter_by_hash(
        [
            (2**64 - 1) * min(size, 2 * limit + 50) // size - 2**63
            for size in sizes.values()
        ]
    )
    max_hash = array_max(F.slice(sort_array(collect_set("draw")), 1, limit))
    sample = filter_by_hash(
        [
            cutoff
            for _, cutoff in sorted(
                candidates.groupBy("speaker").agg(max_hash).collect()
            )
        ]
    )
    return sample.select("speaker", "text").distinct()


def _count_features(batches: Batches, max_order: int) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        for lang_id in pc.unique(batch["speaker"]).to_pylist():
            words = Words.of_letters(
                batch["text"].filter(pc.equal(batch["speaker"], lang_id))
            )
            indices, inverse = _deduplicate_words(words)
            word_counts = np.bincount(inverse)
            for order in range(max_order + 1):
                word_ids, keys = _extract_features(words, indices, order)
                unique_keys, feature_ids = np.unique(keys, return_inverse=True)
                yield {
                    "speaker": np.full(len(unique_keys), lang_id),
                    "order": np.full(len(unique_keys), order),
                    "key": unique_keys.view(np.int64),
                    "count": np.bincount(feature_ids, word_counts[word_ids]),
                }


def _deduplicate_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct word, and the inverse indices as in ``np.unique``."""
    unique_hashes, inverse = np.unique(words.hashes(), return_inverse=True)
    indices = np.empty(len(unique_hashes), np.int64)
    indices[inverse] = np.arange(len(inverse))
    return indices, inverse


def _extract_features(
    words: Words, indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's source word, as a position in ``indices``, and its hash key.

    For n-grams, words are padded with a space on both sides. The padding itself is not emitted as a unigram.
    """
    starts = words.starts[indices]
    ends = words.ends[indices]
    if order == _WORD_ORDER:
        return np.arange(len(indices)), hash_spans(words.data, starts, ends)
    lengths = ends - starts + 2
    padded = words.data[concat_ranges(starts - 1, lengths)]
    bounds = lengths_to_offsets(lengths)
    padded[bounds[:-1]] = padded[bounds[1:] - 1] = ord(" ")
    offsets = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
    char_bounds = np.searchsorted(offsets, bounds)
    skip = int(order == 1)
    counts = np.maximum(np.diff(char_bounds) - 2 * skip - order + 1, 0)
    positions = concat_ranges(char_bounds[:-1] + skip, counts)
    return lengths_to_run_ids(counts), hash_spans(
        padded, offsets[positions], offsets[positions + order]
    ) + np.uint64(order)
