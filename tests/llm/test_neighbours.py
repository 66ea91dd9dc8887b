"""Tests for nearest neighbour search against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, raise_error, when

from boardtrail.llm import queries
from boardtrail.llm.neighbours import build_index
from boardtrail.llm.routing import partition_graph, normalize_vectors, build_knn_graph
from tests.llm.corpus import documents
from tests.support import collect_records, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-np.cumsum(np.multiply(vectors[query_id], vector))[-1], vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -float(score))
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(12)
    return np.tile(rng.normal(size=(8, 12)), (count // 8, 1)) + rng.normal(
        0, 0.2, (count, 12)
    )


def test_partitions_are_balanced_and_cut_few_edges():
    points = normalize_vectors(make_clustered_vectors(800))
    graph = build_knn_graph(points, 10)
    assert np.bincount(partition_graph(points, graph, 5)).tolist() == [160] * 5
    labels = partition_graph(points, graph, 8)
    assert (labels[graph] == labels[:, None]).mean() > 0.95


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(1600).tolist()))
    embeddings_df = documents(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(embeddings_df, parts=16, sample_rows=800, block_rows=60)
    actual = set(
        collect_sorted_tuples(
            index.search(embeddings_df.filter("vec_id % 20 = 0"), 20),
            "query_id",
            "vec_id",
        )
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 1600, 20), 20)
    }
    assert index.sizes.sum() == 1600 and index.probes <= 4 and index.recall >= 0.96
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_search_skips_unprobed_partitions(spark):
    vectors = dict(enumerate(make_clustered_vectors(800).tolist()))
    embeddings_df = documents(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(embeddings_df, parts=8, block_rows=30)
    probed_partitions = index.router.ranking(np.array([vectors[0]]))[
        0, : index.probes
    ].tolist()
    embedding_or_error = when(
        col("part").isin(probed_partitions), col("embedding")
    ).otherwise(raise_error("Moved needlessly"))
    guarded_index = replace(
        index, rows=index.rows.withColumn("embedding", embedding_or_error)
    )
    query_df = embeddings_df.filter("vec_id = 0")
    assert len(probed_partitions) < 8
    assert collect_sorted_tuples(guarded_index.search(query_df, 5)) == sorted(
        brute_force_knn(vectors, [0], 5), key=repr
    )
    assert not collect_records(guarded_index.search(query_df.limit(0), 5))


def test_handles_edge_case_vectors_and_ties(spark):
    valid_vectors = {n: [1.0, 2.0] for n in range(30)} | {
        30: [3.0, 0.0],
        31: [-1.0, -1.0],
        32: [0.1, 9.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *(valid_vectors | {30: [3.0]}).items(),
        *enumerate(invalid_vectors, 40),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = documents(
        spark, [*rows, (0, [1.0, 2.0]), (1, [7.0, 7.0])], EMBEDDING_SCHEMA
    )
    index = build_index(embeddings_df)
    for k in (3, 50):
        assert collect_sorted_tuples(index.search(embeddings_df, k)) == sorted(
            brute_force_knn(valid_vectors, valid_vectors, k), key=repr
        )


def test_empty_index_returns_no_results(spark):
    index = build_index(documents(spark, [], EMBEDDING_SCHEMA))
    assert not collect_records(
        index.search(documents(spark, [(1, [1.0, 2.0])], EMBEDDING_SCHEMA), 5)
    )


def test_recall_on_sample_data(spark, large_dir):
    vectors = dict(
        collect_sorted_tuples(
            queries.read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    vectors = {vec_id: np.array(vector) for vec_id, vector in vectors.items()}
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_tuples(
            queries.nearest_neighbours(spark, large_dir)
        )
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-15)
        for pair in matched_pairs
    )
