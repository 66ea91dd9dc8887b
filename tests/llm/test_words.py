"""Tests for the vectorized array kernels against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from boardtrail.llm.arrays import slice_by_weight
from boardtrail.llm.tasks import rebatch_by_group
from boardtrail.llm.words import Words, ngram_hashes
from tests.llm.corpus import words

TEXTS = st.lists(st.text("ab \n\x0b\x00é1.日—", max_size=40), max_size=6)


def to_word_lists(tokenized: Words) -> list[list[str]]:
    strings = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends, strict=True)
    ]
    return [
        strings[start:end]
        for start, end in zip(tokenized.bounds[:-1], tokenized.bounds[1:], strict=True)
    ]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex(texts):
    array = pa.array(["skipped", *texts])[1:]
    assert to_word_lists(Words.between_spaces(array)) == [words(text) for text in texts]
    assert to_word_lists(Words.of_letters(array)) == [
        regex.findall(r"\pL+", text) for text in texts
    ]


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    tokenized = Words.between_spaces(pa.array(texts, pa.string()))
    ngrams = [
        tuple(doc_words[max(0, end - ngram_size) : end])
        for doc_words in map(words, texts)
        for end in range(1, len(doc_words) + 1)
    ]
    hashes = ngram_hashes(tokenized.hashes(), tokenized.bounds, ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
@settings(deadline=None)
def test_rebatching_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    group_sizes = [
        size
        for _, offsets in rebatch_by_group(iter(batches), ["key"])
        for size in np.diff(offsets)
    ]
    assert group_sizes == [keys.count(key) for key in sorted(set(keys))]


def test_oversized_element_starts_new_slice():
    assert slice_by_weight(np.array([1, 1, 50, 1, 9]), 10) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]
