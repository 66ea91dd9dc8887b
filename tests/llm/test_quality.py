"""Tests for gradient-boosted trees and the text quality classifier."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from boardtrail.llm import queries
from boardtrail.llm.boosting import fit_boosted_trees
from boardtrail.llm.quality import fit_quality_classifier, text_statistics
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text
from tests.support import collect_records, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > -0.2)
    model = fit_boosted_trees(
        features[:3000], labels[:3000].astype(float), trees=30, depth=3, rate=0.3
    )
    assert ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + (row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    margins = np.array(
        [
            model.base + sum(traverse(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.predict(features[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in generate_edge_case_texts(Random(7))] + [
        "One line.\nOne line.\n\nAnother, $$$ ONE"
    ]
    batch_stats = text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert batch_stats.tolist() == [
        text_statistics(pa.array([text]))[0].tolist() for text in texts
    ]


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rng = Random(8)
    # Even-numbered documents are synthetic low-quality examples.
    texts = [
        generate_text(rng, 50).replace(" ", " " if doc_id % 2 else "### ")
        for doc_id in range(100)
    ]
    rows = [
        *enumerate([*texts, *generate_edge_case_texts(rng)]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (0, 1),
        (3, 1),
        (61, None),
        (None, 0),
        (63, 7),
        (999, 0),
    ]
    docs_df = documents(spark, rows)
    classifier = fit_quality_classifier(
        docs_df, documents(spark, labels, LABEL_SCHEMA), sample_rows=40
    )
    scores = collect_sorted_tuples(docs_df.select("doc_id", classifier.score("text")))
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert all(
        (score > 0.5) == doc_id % 2 for doc_id, score in scores if doc_id in range(100)
    )
    assert dict(scores)[100] == dict(scores)[101]


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    classifier = fit_quality_classifier(docs_df, documents(spark, [], LABEL_SCHEMA))
    assert collect_sorted_tuples(docs_df.select(classifier.score("text"))) == [
        (0.5,)
    ] * len(rows)


def test_holdout_accuracy(spark, large_dir):
    holdout_df = queries.quality_scores(spark, large_dir).filter("held_out")
    rows = collect_records(
        holdout_df.join(queries.read_table(spark, large_dir, "labels"), "doc_id")
    )
    assert len(rows) > 700 and sum(
        row["predicted"] == row["quality"] for row in rows
    ) >= 0.97 * len(rows)
