"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardtrail.llm.arrays import slice_by_weight, find_run_bounds

# Keep text batches small enough for the intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19
MAX_BROADCAST_IDS = 1_000_000
_ROW_OVERHEAD_BYTES = 64
_SUM_CHUNK_SIZE = 1 << 13

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Sequence]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")).cast("string")).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to the 64-bit type that tasks expect."""
    return col("doc_id").cast("long").alias("doc_id")


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain dictionaries of columns."""
    schema = arrow_schema(schema_ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def map_text(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of ``sanitize_text`` output, returning a ``return_type`` column."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in _slice_rows_by_bytes(texts, max_bytes)]
        )

    return arrow_udf(apply_in_batches, return_type)(sanitize_text(text))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Batches:
    """Split batches so that each holds about ``max_bytes`` of ``column``. Oversized values are never split."""
    for batch in batches:
        for rows in _slice_rows_by_bytes(batch[column], max_bytes):
            yield batch[rows]


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group bounds. Rows must already be sorted by the numeric ``keys``.

    For many small groups this is much cheaper than one ``applyInArrow`` call per group. The caller must ensure that
    group sizes are bounded.
    """
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_run_bounds(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        pending_group = rows[bounds[-1] :] if len(rows) else None
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def batch_to_dict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Convert a batch to a dictionary of columns that can be extended and yielded to ``map_batches``."""
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def sum_partition_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``aggregate_partition`` returns for each partition.

    The input is coalesced to a few partitions per core, regardless of its size. The partial arrays are split into
    chunks and summed after a shuffle, so only the total is collected to the driver.
    """
    total = np.zeros(int(np.prod(shape)))
    chunk_starts = range(0, len(total), _SUM_CHUNK_SIZE)

    def emit_chunks(batches: Batches) -> Iterator[Columns]:
        values = aggregate_partition(batches).astype(np.float64).ravel()
        if values.any():
            yield {
                "first": chunk_starts,
                "values": [
                    values[start : start + _SUM_CHUNK_SIZE].tobytes()
                    for start in chunk_starts
                ],
            }

    def sum_chunks(batches: Batches) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values(), strict=True):
                sums[start] = sums.get(start, 0) + np.frombuffer(values)
        yield {
            "first": list(sums),
            "values": [values.tobytes() for values in sums.values()],
        }

    chunk_schema = "first bigint, values binary"
    chunks = map_batches(
        df.coalesce(8 * df.sparkSession.sparkContext.defaultParallelism),
        emit_chunks,
        chunk_schema,
    )
    for start, values in map_batches(
        chunks.repartition("first"), sum_chunks, chunk_schema
    ).collect():
        total[start : start + _SUM_CHUNK_SIZE] = np.frombuffer(values)
    return total.reshape(shape)


def sample_ids(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``rows`` values of ``key``, independently of partitioning, and add a broadcast hint."""
    return broadcast(df.select(key).orderBy(xxhash64(key, lit(seed))).limit(rows))


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table of at most ``MAX_BROADCAST_IDS`` rows; otherwise joins shuffle."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _slice_rows_by_bytes(values: pa.Array, max_bytes: int) -> list[slice]:
    return slice_by_weight(
        pc.binary_length(values).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )
