"""Compare sets of ids using matrix multiplication, in blocks of bounded size within each partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETS_PER_BLOCK = 1_024


def blocks(
    batches: Iterator[pa.RecordBatch], size: int = SETS_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into blocks of at most ``size`` consecutive rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def build_incidence_matrix(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct items and a binary matrix with one row per set and one column per item."""
    items, column_indices = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(sets), len(items)), dtype=np.float32)
    matrix[
        np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()), column_indices
    ] = 1
    return items, matrix


def count_co_occurrences(sets: DataFrame, column: str) -> DataFrame:
    """Count the sets in ``column`` that contain each item pair ``a <= b``, returning the count as ``together``.

    Multiplying each block's incidence matrix by its transpose emits one row per pair per block rather than per set.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            items, matrix = build_incidence_matrix(block[column])
            counts = np.triu(matrix.T @ matrix).astype(np.int64)
            a, b = counts.nonzero()
            yield pa.record_batch(
                [items[a], items[b], counts[a, b]], ["a", "b", "together"]
            )

    partial_counts = sets.select(column).mapInArrow(
        count_pairs, "a bigint, b bigint, together bigint"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("together").alias("together"))
