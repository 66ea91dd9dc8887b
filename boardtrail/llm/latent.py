"""Latent semantic analysis of short overlapping passages.

The singular vectors are computed in one pass over all passages, using the randomised range finder and the Nyström
method from Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). Each task computes the product for
its own partition, so only term-by-rank matrices are aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boardtrail.llm.arrays import lengths_to_run_ids, concat_ranges, count_by_value
from boardtrail.llm.tasks import Batches, rebatch_by_bytes, sum_partition_arrays
from boardtrail.llm.words import Words

PASSAGE_WORDS = 32
# Number of hash buckets for words, which bounds every array sent to tasks. One extra term id is reserved for padding.
TERMS = 1 << 17

_STRIDE = PASSAGE_WORDS // 2
_OVERSAMPLING = 16
_SCATTERED_PASSAGES = 96


@dataclass(frozen=True)
class Passages:
    """Sliding windows with 50% overlap that cover every word in a batch of texts.

    Passage ``i`` starts at word ``first[i]`` of ``hashes`` and belongs to text ``text[i]``. ``terms[i]`` holds its
    distinct term ids, padded with ``TERMS``. Text ``t`` spans the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    first: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Split ``texts`` into passages, ignoring case and punctuation."""
        words = Words.of_letters(texts, digits=True)
        hashes = words.hashes()
        max_offsets = np.maximum(words.counts - PASSAGE_WORDS, 0)
        window_counts = (words.counts > 0) - (-max_offsets // _STRIDE)
        text_ids = lengths_to_run_ids(window_counts)
        starts = words.bounds[text_ids] + np.minimum(
            concat_ranges(0, window_counts) * _STRIDE, max_offsets[text_ids]
        )
        padded = np.append(
            _hashes_to_term_ids(hashes), np.full(PASSAGE_WORDS, TERMS, np.int32)
        )
        terms = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[starts]
        terms[np.arange(PASSAGE_WORDS) >= words.counts[text_ids, None]] = TERMS
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = TERMS
        return cls(hashes, words.bounds, text_ids, starts, terms)

    def around(self, passage: int, margin: int) -> np.ndarray:
        """Return a passage's word hashes with up to ``margin`` words of context from the same text on each side."""
        text_start, text_end = self.bounds[self.text[passage] :][:2]
        start = self.first[passage]
        return self.hashes[
            max(text_start, start - margin) : min(
                text_end, start + PASSAGE_WORDS + margin
            )
        ]

    def steps(self, size: int = 256) -> list[slice]:
        """Return slices that split the passages into chunks whose dense vectors fit in the CPU cache."""
        return [slice(start, start + size) for start in range(0, len(self.terms), size)]


@dataclass(frozen=True)
class LatentSpace:
    """Projection from TF-IDF vectors to a latent space.

    Term ``t`` has weight ``idf[t]`` and adds ``loadings[rows[t]]`` to a passage's vector. Row 0 is all zeros.
    """

    idf: np.ndarray
    rows: np.ndarray
    loadings: np.ndarray

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each word."""
        return self.idf[_hashes_to_term_ids(hashes)]

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, using binary term frequencies."""
        weights = self.idf.take(terms)
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage's unit TF-IDF vector into the latent space."""
        vectors = np.zeros((len(terms), self.loadings.shape[1]), np.float32)
        rows = np.sort(self.rows.take(terms), axis=1).T
        for column in rows[rows.any(axis=1)]:
            vectors += self.loadings.take(column, axis=0)
        vectors /= self.norms(terms)[:, None]
        return vectors


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the document frequency of each term in the ``text`` column, and the total row count."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(TERMS + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            words = Words.of_letters(batch["text"], digits=True)
            pairs, _ = count_by_value(
                lengths_to_run_ids(words.counts) * TERMS
                + _hashes_to_term_ids(words.hashes())
            )
            np.add.at(counts, pairs & (TERMS - 1), 1)
            counts[TERMS] += len(batch)
        return counts

    totals = sum_partition_arrays(texts.select("text"), count_partition, (TERMS + 1,))
    return totals[:TERMS], int(totals[TERMS])


def inverse_document_frequencies(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Convert the output of ``document_frequencies`` to positive IDF weights, with 0 for the padding term."""
    return np.append(np.log1p((num_docs + 1) / (doc_freqs + 1)), 0).astype(np.float32)


def fit_latent_space(
    texts: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int, seed: int
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors of the passage matrix of ``texts``, restricted to ``vocabulary``.

    Each passage is a unit TF-IDF row, with its text's ``weight`` as the sample weight.
    """
    rows = np.zeros(TERMS + 1, np.int32)
    rows[vocabulary] = np.arange(1, len(vocabulary) + 1)

    def build_space(directions: np.ndarray) -> LatentSpace:
        loadings = np.vstack(
            [np.zeros(directions.shape[1]), idf[vocabulary, None] * directions]
        )
        return LatentSpace(idf, rows, loadings.astype(np.float32))

    num_probes = min(rank + _OVERSAMPLING, len(vocabulary))
    probes = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(vocabulary), num_probes))
    ).Q
    sketch = _gram_product(texts, build_space(probes))
    basis, factor = np.linalg.qr(sketch)
    core = (
        factor
        @ np.linalg.pinv(probes.T @ sketch, rcond=1e-6, hermitian=True)
        @ factor.T
    )
    return build_space(basis @ np.linalg.svd(core, hermitian=True).U[:, :rank])


def _gram_product(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute ``A.T @ A @ D`` for the passage matrix ``A`` and the directions ``D`` of ``space``."""

    def multiply_partition(batches: Batches) -> np.ndarray:
        product = np.zeros(space.loadings.shape)
        for batch in rebatch_by_bytes(batches):
            passages = Passages.of(batch["text"])
            scales = batch["weight"].to_numpy()[passages.text] / space.norms(
                passages.terms
            )
            for chunk in passages.steps(_SCATTERED_PASSAGES):
                terms = passages.terms[chunk]
                unique_rows, inverse = np.unique(space.rows[terms], return_inverse=True)
                transposed = np.zeros((len(unique_rows), len(terms)), np.float32)
                transposed[inverse, np.arange(len(terms))[:, None]] = (
                    space.idf[terms] * scales[chunk, None]
                )
                product[unique_rows] += transposed @ space.project(terms)
        return product

    return sum_partition_arrays(texts, multiply_partition, space.loadings.shape)[1:]


def _hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (TERMS - 1)).astype(np.int32)
