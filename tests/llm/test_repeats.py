"""Tests for substring deduplication against a sliding-window reference implementation."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardtrail.llm import queries
from boardtrail.llm.repeats import remove_repeats
from boardtrail.llm.suffixes import longest_previous_factors
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples


def remove_repeats_reference(rows, window_size, keep_first):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[start : start + window_size])
        for _, text in encoded_docs
        for start in range(len(text) - window_size + 1)
    )
    seen = set()
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                window_counts[window_hash := hash(text[start : start + window_size])]
                > 1
            ):
                if window_hash in seen or not keep_first:
                    removal_mask[start : start + window_size] = b"\1" * window_size
                seen.add(window_hash)
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "spans": [
                {"start": span.start(), "end": span.end()}
                for span in re.finditer(b"\1+", removal_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_removed in zip(text, removal_mask, strict=True)
                if not is_removed
            ),
        }


@given(st.text("ab\0", min_size=12, max_size=60), st.integers(1, 12))
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(text, max_length):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = range(len(text) - max_length + 1)
    lengths, sources = longest_previous_factors(
        data, np.isin(np.arange(len(text)), starts), max_length
    )
    for start in starts:
        prefix_lengths = [
            len(
                os.path.commonprefix(
                    [text[prev_start:], text[start : start + max_length]]
                )
            )
            for prev_start in range(start)
        ]
        assert lengths[start] == max(prefix_lengths, default=0)
        assert not lengths[start] or prefix_lengths[sources[start]] == lengths[start]


@pytest.mark.parametrize(
    "length, keep_first, part_bytes",
    [(100, True, 900), (100, False, 900), (12, True, 1 << 20)],
)
def test_remove_repeats_matches_reference(spark, length, keep_first, part_bytes):
    rng = Random(9)
    passage = generate_text(rng, 70)
    duplicate_text = generate_text(rng, 90)
    boundary_text = rng.randbytes(length).hex()
    texts = [
        f"{generate_text(rng, prefix_length)} {passage[rng.randrange(99) :]} {generate_text(rng, 9)}"
        for prefix_length in range(60)
    ]
    texts += (
        [duplicate_text] * 20
        + ["ab" * size for size in (5, 50, 51, 2000)]
        + [generate_text(rng, 40) * 2, *generate_edge_case_texts(rng)]
    )
    texts += [
        f"<{boundary_text[:length]}>",
        f"({boundary_text[:length]})",
        f"<{boundary_text[length + 1 :]}>",
        f"({boundary_text[length + 1 :]})",
    ]
    rng.shuffle(texts)
    text_to_split = generate_text(rng, 30)
    rows = [
        (None, passage),
        *enumerate([*texts, text_to_split[:70], text_to_split[70:], text_to_split]),
    ]
    result_df = remove_repeats(documents(spark, rows), length, keep_first, part_bytes)
    assert_same_rows(
        collect_records(result_df),
        list(remove_repeats_reference(rows, length, keep_first)),
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_duplicate_rows_get_identical_results(spark, keep_first):
    text = generate_text(Random(10), 200)
    result_df = remove_repeats(documents(spark, [(1, text)] * 2), keep_first=keep_first)
    assert (
        collect_sorted_tuples(result_df, "kept")
        == [(text.encode() if keep_first else b"",)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(remove_repeats(documents(spark, [])))


def test_repeated_spans_query_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_rows = remove_repeats_reference(
        collect_sorted_tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        ),
        400,
        False,
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in (
            row.values() for row in reference_rows
        )
    ]
    assert collect_sorted_tuples(queries.repeated_spans(spark, data_dir)) == sorted(
        expected, key=repr
    )
