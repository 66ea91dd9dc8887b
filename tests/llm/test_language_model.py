"""Tests for the deleted interpolation language model against a pure Python reference."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from boardtrail.llm import queries
from boardtrail.llm.language_model import (
    COUNT_CLASSES,
    fit_interpolated_model,
    fit_mixture_weights,
)
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text, words
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples


def extract_ngrams(text, order):
    tokens = (
        ["start"] * (order - 1)
        + [word.encode().lower() for word in words(text)]
        + ["end"]
    )
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def compute_reference_scores(rows, order, weights):
    ngram_counts = Counter()
    context_counts = Counter()
    for ngram in (
        gram
        for doc_id, text in rows
        if doc_id and doc_id % 4
        for gram in extract_ngrams(text, order)
    ):
        ngram_counts.update(ngram[-length:] for length in range(1, order + 1))
        context_counts.update(ngram[-length:-1] for length in range(1, order + 1))
    total_tokens = context_counts[()]
    vocab_size = sum(len(gram) == 1 for gram in ngram_counts) + 1

    def compute_probability(ngram):
        suffixes = [
            ngram[-length:]
            for length in range(1, order + 1)
            if context_counts[ngram[-length:-1]]
        ]
        bucket_weights = weights[
            len(suffixes) * COUNT_CLASSES
            + context_counts[suffixes[-1][:-1]].bit_length()
        ]
        assert abs(sum(bucket_weights[: len(suffixes) + 1]) - 1) < 1e-9
        return bucket_weights[0] / vocab_size + sum(
            bucket_weights[len(gram)] * ngram_counts[gram] / context_counts[gram[:-1]]
            for gram in suffixes
        )

    for doc_id, text in rows:
        unigram_counts = [
            ngram_counts[ngram[-1:]] for ngram in extract_ngrams(text, order)
        ]
        yield {
            "doc_id": doc_id,
            "held_out": not (doc_id and doc_id % 4),
            "n_tokens": len(unigram_counts),
            "n_known": sum(count > 0 for count in unigram_counts),
            "train_tokens": total_tokens,
            "base_score": sum(
                math.log10((count + 0.1) / (total_tokens + 0.1 * vocab_size))
                for count in unigram_counts
            ),
            "score": sum(
                math.log10(compute_probability(ngram))
                for ngram in extract_ngrams(text, order)
            ),
        }


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_python_reference(spark, order):
    rng = Random(5)
    texts = [
        *(generate_text(rng, rng.randrange(80)) for _ in range(201)),
        *generate_edge_case_texts(rng),
        "TA Ne PÉ",
        "end start",
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    model = fit_interpolated_model(
        documents(spark, rows), col("doc_id") % 4 != 0, order, chunk_tokens=20_000
    )
    expected = compute_reference_scores(rows, order, model.weights.tolist())
    assert_same_rows(collect_records(model.scores().drop("perplexity")), list(expected))


def test_scores_match_reference_when_chunks_have_few_ngrams_per_range(spark):
    rng = Random(6)
    rows = [(doc_id, generate_text(rng, 20)) for doc_id in range(24)]
    model = fit_interpolated_model(
        documents(spark, rows), col("doc_id") % 4 != 0, chunk_tokens=2
    )
    assert_same_rows(
        collect_records(model.scores().drop("perplexity")),
        list(compute_reference_scores(rows, 3, model.weights.tolist())),
    )


def test_expectation_maximisation_recovers_weights_per_bucket():
    first_bucket = 2 * COUNT_CLASSES + 1
    second_bucket = 2 * COUNT_CLASSES + 5
    token_counts = np.array([1, 3, 6, 7, 2, 1]) * 10**6
    weights = fit_mixture_weights(
        np.repeat([first_bucket, second_bucket], 3),
        np.hstack([np.eye(3)] * 2),
        token_counts,
    )
    assert weights[[first_bucket, second_bucket]].ravel() == pytest.approx(
        token_counts / 10**7, abs=1e-5
    )
    assert weights[COUNT_CLASSES].tolist() == [0.5, 0.5, 0]


@pytest.mark.parametrize("rows", [[], [(1, "never learnt")]])
def test_scores_are_zero_without_training_data(spark, rows):
    scores_df = fit_interpolated_model(
        documents(spark, rows), lit(False), order=2
    ).scores()
    assert collect_sorted_tuples(
        scores_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0, 0)] * len(rows)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out_rows = collect_records(
        queries.language_model_scores(spark, sample_dir).filter("held_out")
    )
    assert (
        0
        > sum(row["score"] for row in held_out_rows)
        > sum(row["base_score"] for row in held_out_rows)
    )
