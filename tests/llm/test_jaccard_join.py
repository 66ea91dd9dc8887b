"""Tests for the Jaccard join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from boardtrail.llm.arrays import hash_integers
from boardtrail.llm.jaccard_join import drop_near_duplicates, jaccard_join
from boardtrail.llm.lsh_forest import LshForest
from boardtrail.session import materialize
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text, words
from tests.support import collect_records, collect_sorted_tuples


def brute_force_jaccard_join(rows, threshold):
    def extract_shingles(text):
        tokens = words(text and text.lower())
        return {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = [
        extract_shingles(text) if doc_id is not None else set() for doc_id, text in rows
    ]
    class_ids, link_counts = [doc_id for doc_id, _ in rows], Counter()
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if (
            intersection_size
            and intersection_size
            / (len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size)
            >= threshold
        ):
            link_counts.update([i, j])
            canonical_id, merged_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                canonical_id if class_id == merged_id else class_id
                for class_id in class_ids
            ]
    return sorted(
        (
            (doc_id, class_ids[index], link_counts[index])
            for index, (doc_id, _) in enumerate(rows)
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(6)

    def replace_random_words(text, num_edits):
        tokens = text.split()
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = generate_text(rng, 1)
        return " ".join(tokens)

    base_text = generate_text(rng, 150)
    chain_tokens = generate_text(rng, 400).split()
    shared_prefix = generate_text(rng, 60)
    texts = [replace_random_words(base_text, rng.randrange(5)) for _ in range(90)]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(25))}" for _ in range(40)
    ]
    texts += [
        variant
        for text in (generate_text(rng, 90) for _ in range(20))
        for variant in (text, replace_random_words(text, 2).upper())
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "too short",
        "Too  short",
        "too short too",
        None,
    ]
    texts += generate_edge_case_texts(rng)
    texts.append(replace_random_words(texts[-1], 50))
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (500, "twice the same"),
        (500, "twice the same"),
        (None, base_text),
    ]


@pytest.mark.parametrize("threshold, block_members", [(0.8, 16), (0.6, 1024)])
def test_classes_and_link_counts_match_brute_force(
    spark, rows, threshold, block_members
):
    docs_df = documents(spark, rows)
    expected = brute_force_jaccard_join(rows, threshold)
    classes_df = materialize(
        jaccard_join(docs_df, threshold=threshold, block_members=block_members)
    )
    assert collect_sorted_tuples(classes_df) == expected
    deduplicated_df = drop_near_duplicates(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sorted(
        {(class_id,) for _, class_id, _ in expected}, key=repr
    )


def test_lsh_recall_at_threshold_matches_theoretical_rate():
    forest = LshForest.for_recall(0.8, 0.9, trees=8)
    hashes = hash_integers(np.arange(200_000)).reshape(-1, 50)
    is_candidate = (
        forest.labels(list(hashes[:, :45])) == forest.labels(list(hashes[:, 5:]))
    ).any(axis=1)
    assert forest.depth == 6 and is_candidate.mean() == pytest.approx(
        1 - (1 - 0.8**6) ** 8, abs=0.015
    )
    assert LshForest.for_recall(0.8, 0.999, trees=8).depth == 2


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest.for_recall(0.1, 0.99, trees=2)


def test_empty_table(spark):
    docs_df = documents(spark, [])
    classes_df = jaccard_join(docs_df)
    assert not collect_records(classes_df) and not collect_records(
        drop_near_duplicates(docs_df, classes_df)
    )
