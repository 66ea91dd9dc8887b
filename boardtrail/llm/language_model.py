"""Document scoring with an n-gram model smoothed by deleted interpolation.

A token's probability mixes a uniform estimate with the maximum-likelihood estimates of every order. Tokens are
bucketed by their longest observed context and the binary logarithm of its count, and each bucket has its own mixture
weights. The weights are fitted by expectation-maximisation on a held-out ("deleted") split of the training text, using
counts from the rest. See Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data"
(1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

from boardtrail.llm.arrays import reduce_runs, count_by_value
from boardtrail.llm.ngram_counts import (
    Chunk,
    NgramCounts,
    DatasetSplit,
    CorpusTotals,
    count_ngrams,
)
from boardtrail.llm.tasks import Columns
from boardtrail.llm.words import lag_within_text

MAX_ORDER = 5
COUNT_CLASSES = 64

_LEVEL_BITS = 8
_LEVELS_PER_HALVING = 2
_EM_STEPS = 500
_EM_TOLERANCE = 1e-6
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class InterpolatedModel:
    """Interpolated n-gram model. ``weights[bucket]`` holds the uniform weight followed by one weight per order."""

    counts: NgramCounts
    weights: np.ndarray

    def scores(self, pseudo_count: float = 0.1) -> DataFrame:
        """Return each document's log10 probability (``score``) and ``perplexity``.

        ``base_score`` is the log10 probability under a unigram model with additive smoothing of ``pseudo_count``.
        ``held_out`` marks documents not used for training, ``n_known`` counts in-vocabulary tokens, and
        ``train_tokens`` is the number of training tokens. All unknown tokens share one vocabulary entry.
        """
        weights = self.weights
        totals = self.counts.trained
        vocab_size = self.counts.types + 1

        def score_chunk(chunk: Chunk) -> Columns:
            buckets, estimates = _compute_ngram_estimates(chunk, totals)
            probs = weights[buckets, 0] / vocab_size
            for order, estimate in enumerate(estimates, 1):
                probs += weights[buckets, order] * estimate
            unigram_probs = (chunk.counts[0] + pseudo_count) / (
                totals.tokens + pseudo_count * vocab_size
            )
            lengths = np.diff(chunk.bounds)
            log_probs = reduce_runs(np.add, np.log10(probs), chunk.bounds)
            return {
                "doc_id": chunk.doc_ids,
                "held_out": np.full(len(lengths), chunk.part == DatasetSplit.UNSEEN),
                "n_tokens": lengths,
                "n_known": reduce_runs(
                    np.add, chunk.counts[0] > 0, chunk.bounds, np.int64
                ),
                "train_tokens": np.full(len(lengths), totals.tokens),
                "base_score": reduce_runs(
                    np.add, np.log10(unigram_probs), chunk.bounds
                ),
                "score": log_probs,
                "perplexity": 10 ** (-log_probs / lengths),
            }

        return self.counts.map_all(score_chunk, _SCORES_SCHEMA)


def fit_interpolated_model(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    holdout_modulus: int = 10,
    chunk_tokens: int = 1 << 19,
) -> InterpolatedModel:
    """Fit a model on the documents where ``is_training`` is true. The model can score all of ``docs``.

    One in ``holdout_modulus`` training documents is held out to fit the weights, but is included in the final counts.
    A null or empty text consists of only the end token, and long texts are not truncated. Each row is counted and
    scored independently, even if it is a duplicate or has a null id. A null ``is_training`` is treated as false.
    Without training text, the vocabulary contains only the unknown token, so every score is 0. Empty input produces
    no scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    is_holdout = pmod(xxhash64("doc_id"), lit(holdout_modulus)) == 0
    train_split = when(is_holdout, DatasetSplit.DELETED.value).otherwise(
        DatasetSplit.RETAINED.value
    )
    counts = count_ngrams(
        docs,
        when(is_training, train_split).otherwise(DatasetSplit.UNSEEN.value),
        order,
        chunk_tokens,
    )
    return InterpolatedModel(
        counts, fit_mixture_weights(*_collect_held_out_events(counts))
    )


def fit_mixture_weights(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit the mixture weights of each bucket by expectation-maximisation.

    Event ``i`` represents ``token_counts[i]`` tokens in ``buckets[i]`` with the estimates ``estimates[:, i]``. Each
    bucket has a pseudo-count of one, split across the orders whose context was observed, so none gets zero weight.
    """
    components = np.arange(len(estimates))
    is_usable = components[:, None] <= np.repeat(components, COUNT_CLASSES)
    prior = is_usable / is_usable.sum(axis=0)
    weights, prev_log_likelihood = prior, -np.inf
    for _ in range(_EM_STEPS):
        joint = weights[:, buckets] * estimates
        marginal = joint.sum(axis=0)
        expected = prior + [
            np.bincount(buckets, row, prior.shape[1])
            for row in joint * (token_counts / marginal)
        ]
        weights = expected / expected.sum(axis=0)
        log_likelihood = token_counts @ np.log(marginal)
        if (
            abs(log_likelihood - prev_log_likelihood)
            <= _EM_TOLERANCE * token_counts.sum()
        ):
            break
        prev_log_likelihood = log_likelihood
    return weights.T


def _compute_ngram_estimates(
    chunk: Chunk, totals: CorpusTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    Every word has a next token, so a context's count equals that of the shorter n-gram ending one token earlier.
    """
    contexts = [np.full(len(chunk.counts[0]), float(totals.tokens))]
    contexts += [
        lag_within_text(counts, chunk.bounds, totals.documents)
        for counts in chunk.counts[:-1]
    ]
    buckets = np.zeros(len(chunk.counts[0]), np.int64)
    for order, context in enumerate(contexts, 1):
        np.copyto(
            buckets, order * COUNT_CLASSES + np.frexp(context)[1], where=context > 0
        )
    return buckets, [
        counts / np.maximum(context, 1)
        for counts, context in zip(chunk.counts, contexts, strict=True)
    ]


def _collect_held_out_events(
    counts: NgramCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect token counts for the ``DELETED`` split, grouped by bucket and by estimates quantised on a log scale.

    The data collected to the driver is bounded by the size of the quantisation grid, not the corpus. Level 0 encodes
    an estimate of 0.
    """
    totals = counts.retained

    def count_events(chunk: Chunk) -> Columns:
        events, estimates = _compute_ngram_estimates(chunk, totals)
        for estimate in estimates:
            neg_log2 = -np.log2(
                estimate, out=np.zeros(len(estimate)), where=estimate > 0
            )
            events = events << _LEVEL_BITS | np.rint(
                neg_log2 * _LEVELS_PER_HALVING + (estimate > 0)
            ).astype(np.int64)
        return dict(zip(("event", "tokens"), count_by_value(events), strict=True))

    partial_counts = counts.map_deleted(count_events, "event bigint, tokens bigint")
    table = partial_counts.groupBy("event").sum("tokens").toArrow().sort_by("event")
    events, token_counts = (column.to_numpy() for column in table.columns)
    estimates = np.full((counts.order + 1, len(events)), 1 / (counts.types + 1))
    for order in range(counts.order, 0, -1):
        events, level = np.divmod(events, 1 << _LEVEL_BITS)
        estimates[order] = (level > 0) * 0.5 ** ((level - 1) / _LEVELS_PER_HALVING)
    return events, estimates, token_counts
