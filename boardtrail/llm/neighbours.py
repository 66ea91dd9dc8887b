"""Approximate nearest neighbour search by inner product, using learned partitions.

Each vector is stored in the partition that the router ranks highest. A query probes its top-ranked partitions, whose
vectors are scored exactly. The number of probes is calibrated by measuring recall against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from boardtrail.llm.arrays import concat_ranges, find_run_bounds
from boardtrail.llm.routing import Router, fit_router
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    arrow_schema,
    batch_to_dict,
    map_batches,
)
from boardtrail.operators.relational import top_per_key
from boardtrail.session import materialize

_TILE_KEYS = ("part", "row_block", "query_block")
_SCORES_PER_STEP = 1 << 21
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, part int"


@dataclass(frozen=True)
class PartitionIndex:
    """Index of the vectors in ``rows``, partitioned by ``part``. ``recall`` was measured with ``probes`` probes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    dimensions: int
    block_rows: int
    probes: int
    recall: float = 1.0

    def search(self, queries_df: DataFrame, neighbours: int) -> DataFrame:
        """Return each query's approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the inner product in double precision, with ties broken by the smaller id. A query's own id is
        excluded. Extra partitions are probed as needed to return ``neighbours`` results, or all available vectors.
        Queries are filtered and deduplicated by the same rules as indexed vectors.
        """
        return self._search(_clean_vectors(queries_df), neighbours).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _search(self, queries_df: DataFrame, neighbours: int) -> DataFrame:
        """Search each partition in blocks of vectors and queries, so task size stays bounded under partition skew.

        A vector is replicated once per query block of its partition, and is not shuffled if no query probes it.
        """
        router = self.router
        sizes = self.sizes
        dimensions = self.dimensions
        min_probes = self.probes
        schema = arrow_schema(_MATCHES_SCHEMA)

        def route_queries(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                rankings = router.ranking(
                    _to_padded_matrix(batch["embedding"], dimensions)
                )
                probe_counts = np.maximum(
                    (sizes[rankings].cumsum(axis=1) <= neighbours).sum(axis=1) + 1,
                    min_probes,
                )
                yield batch_to_dict(batch) | {
                    "parts": [
                        ranking[:count]
                        for ranking, count in zip(rankings, probe_counts, strict=True)
                    ]
                }

        def rank_tile(queries: pa.Table, indexed: pa.Table) -> pa.Table:
            matches = (
                _find_nearest_in_tile(
                    queries, indexed.sort_by("vec_id"), dimensions, neighbours
                )
                if len(indexed)
                else ()
            )
            return pa.Table.from_batches(
                [pa.record_batch(columns, schema=schema) for columns in matches], schema
            )

        routed_df = materialize(
            map_batches(
                queries_df,
                route_queries,
                "vec_id bigint, embedding array<double>, parts array<int>",
            )
        )
        probes_df = routed_df.select(
            "vec_id", "embedding", explode("parts").alias("part")
        )
        num_row_blocks = -(-sizes // self.block_rows)
        num_query_blocks = -(
            -_count_partition_rows(probes_df, router.parts) // self.block_rows
        )
        index_tiles_df = _copied(
            _assign_blocks(self.rows, "row_block", num_row_blocks),
            "query_block",
            num_query_blocks,
        )
        query_tiles_df = _copied(
            _assign_blocks(probes_df, "query_block", num_query_blocks),
            "row_block",
            num_row_blocks,
        )
        matches_df = (
            query_tiles_df.groupBy(*_TILE_KEYS)
            .cogroup(index_tiles_df.groupBy(*_TILE_KEYS))
            .applyInArrow(rank_tile, _MATCHES_SCHEMA)
        )
        return top_per_key(
            matches_df, ["query_id"], [desc("score"), col("vec_id")], neighbours, "rank"
        )


def build_index(
    vectors_df: DataFrame,
    parts: int = 64,
    sample_rows: int = 10_000,
    target_recall: float = 0.96,
    neighbours: int = 20,
    num_calibration_queries: int = 200,
    block_rows: int = 16_384,
    seed: int = 0,
) -> PartitionIndex:
    """Index every ``vec_id`` and ``embedding``, using a router fitted on at most ``sample_rows`` rows.

    Up to ``num_calibration_queries`` rows are then searched by brute force against all rows, to find the smallest
    number of probes that achieves ``target_recall`` on their true top ``neighbours`` matches.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or contain a null or non-finite value.
    Shorter vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector. Equal vectors with
    different ids are all indexed. An empty index returns no matches.
    """
    valid_df = materialize(_clean_vectors(vectors_df))
    dimensions = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
    sample = (
        valid_df.orderBy(xxhash64("vec_id", lit(seed))).limit(sample_rows).toArrow()
    )
    router = fit_router(
        (
            _to_padded_matrix(sample["embedding"], dimensions)
            if len(sample)
            else np.ones((1, 1))
        ),
        parts,
        seed,
    )

    def assign_partitions(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch_to_dict(batch) | {
                "part": router.ranking(
                    _to_padded_matrix(batch["embedding"], dimensions)
                )[:, 0]
            }

    indexed_df = materialize(
        map_batches(
            valid_df,
            assign_partitions,
            "vec_id bigint, embedding array<double>, part int",
        )
    )
    sizes = _count_partition_rows(indexed_df, router.parts)
    exact_index = PartitionIndex(
        indexed_df, router, sizes, dimensions, block_rows, probes=router.parts
    )
    calibration_df = materialize(
        valid_df.orderBy(xxhash64("vec_id", lit(seed + 1))).limit(
            num_calibration_queries
        )
    )
    return _calibrate_probes(exact_index, calibration_df, neighbours, target_recall)


def _calibrate_probes(
    exact_index: PartitionIndex,
    queries_df: DataFrame,
    neighbours: int,
    target_recall: float,
) -> PartitionIndex:
    queries = queries_df.toArrow().sort_by("vec_id")
    ground_truth = exact_index._search(queries_df, neighbours).toArrow()
    if not len(ground_truth):
        return exact_index
    partition_ranks = np.argsort(
        exact_index.router.ranking(
            _to_padded_matrix(queries["embedding"], exact_index.dimensions)
        ),
        axis=1,
    )
    probe_ranks = partition_ranks[
        np.searchsorted(queries["vec_id"], ground_truth["query_id"]),
        ground_truth["part"].to_numpy(),
    ]
    recalls = np.bincount(probe_ranks).cumsum() / len(ground_truth)
    cutoff_rank = min(int(np.searchsorted(recalls, target_recall)), len(recalls) - 1)
    return replace(
        exact_index, probes=cutoff_rank + 1, recall=float(recalls[cutoff_rank])
    )


def _count_partition_rows(rows: DataFrame, parts: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(parts)])


def _assign_blocks(
    rows: DataFrame, block_col: str, num_blocks: np.ndarray
) -> DataFrame:
    """Hash each row into one of its partition's blocks."""
    return rows.withColumn(
        block_col,
        pmod(F.hash("vec_id"), lit(np.maximum(num_blocks, 1).tolist())[col("part")]),
    )


def _copied(rows: DataFrame, block_col: str, num_blocks: np.ndarray) -> DataFrame:
    """Replicate each row once per block of its partition, dropping rows whose partition has no blocks."""
    num_copies = lit(num_blocks.tolist())[col("part")]
    return rows.filter(num_copies > 0).withColumn(
        block_col, explode(sequence(lit(0), num_copies - 1))
    )


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Zero-pad or truncate to ``dimensions``. Scores are unaffected, as indexed vectors are zero beyond that length."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimensions]


def _find_nearest_in_tile(
    queries: pa.Table, indexed: pa.Table, dimensions: int, neighbours: int
) -> Iterator[Columns]:
    """Select candidates by matrix product, then rescore in a fixed summation order to avoid layout-dependent rounding."""
    vectors, vec_ids = (
        _to_padded_matrix(indexed["embedding"], dimensions),
        indexed["vec_id"].to_numpy(),
    )
    _, group_ids = np.unique(
        vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
    )
    # Duplicate vectors tie on score, so only those with the smallest ids can appear in a query's top k.
    candidates = _top_k_per_group(
        np.argsort(group_ids, kind="stable"), group_ids, neighbours + 1
    )
    vectors, vec_ids, batch_size = (
        vectors[candidates],
        vec_ids[candidates],
        max(1, _SCORES_PER_STEP // len(candidates)),
    )
    tolerance = 1e-12 * dimensions * np.abs(vectors).max()
    kth = -min(neighbours + 1, len(vectors))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_vectors, query_ids = (
            _to_padded_matrix(batch["embedding"], dimensions),
            batch["vec_id"].to_numpy(),
        )
        approx_scores = query_vectors @ vectors.T
        thresholds = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.abs(query_vectors).max(axis=1)
        query_idx, vec_idx = np.nonzero(
            (approx_scores >= thresholds[:, None]) & (query_ids[:, None] != vec_ids)
        )
        scores = sum(
            query_vectors[query_idx, dim] * vectors[vec_idx, dim]
            for dim in range(dimensions)
        )
        top_k = _top_k_per_group(
            np.lexsort((vec_ids[vec_idx], -scores, query_idx)), query_idx, neighbours
        )
        partition = pa.repeat(indexed["part"][0], len(top_k))
        yield {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vec_idx[top_k]],
            "score": scores[top_k],
            "part": partition,
        }


def _top_k_per_group(
    sorted_indices: np.ndarray, group_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the first ``k`` indices of each group. Groups must be contiguous in ``sorted_indices``."""
    return sorted_indices[
        concat_ranges(0, np.diff(find_run_bounds(group_ids[sorted_indices]))) < k
    ]
