"""Corpus-wide counts for every n-gram of every document, with no pruning and no shared vocabulary.

Documents are stored once as chunks of token hashes. Each chunk sends its distinct n-grams and their local counts as
requests, partitioned by hash range. Each range sums the counts and responds to each chunk in request order, so
responses need no keys. A chunk sends each n-gram once, regardless of its frequency.

A larger corpus has more ranges, and so fewer n-grams per request. Requests and responses are therefore encoded a
column at a time, so a task's cost scales with its number of n-grams no matter how many rows they span. Hashes
compress poorly and are sent uncompressed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, size

from boardtrail.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_run_bounds,
    count_by_value,
)
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    arrow_schema,
    doc_id,
    map_batches,
    rebatch_by_bytes,
    sanitize_text,
)
from boardtrail.llm.varints import from_varints, to_varints
from boardtrail.llm.words import Words, unflatten_bytes, flatten_bytes, ngram_hashes
from boardtrail.session import materialize

_END_TOKEN = GOLDEN_GAMMA
_CHUNKS_SCHEMA = "part int, doc_ids array<bigint>, tokens bigint, lengths binary, vocabulary binary, token_ids binary"
_COUNT_REQUESTS_SCHEMA = (
    "range bigint, chunk bigint, part int, keys binary, counts binary"
)
_COUNT_RESPONSES_SCHEMA = "range bigint, chunk bigint, order int, trained binary, retained binary, types bigint"


class DatasetSplit(IntEnum):
    """The split a document belongs to. ``RETAINED`` and ``DELETED`` together form the training set."""

    RETAINED = 0
    DELETED = 1
    UNSEEN = 2


@dataclass(frozen=True)
class Chunk:
    """Documents from one split. ``counts[n - 1][i]`` is the count of the n-gram that ends at token ``i``."""

    part: int
    doc_ids: pa.Array
    bounds: np.ndarray
    counts: list[np.ndarray]


@dataclass(frozen=True)
class CorpusTotals:
    """Document and token totals of the corpus used for counting."""

    documents: int
    tokens: int


@dataclass(frozen=True)
class NgramCounts:
    """Materialized chunks and their count responses. ``types`` is the number of distinct training tokens."""

    chunks: DataFrame
    answers: DataFrame
    order: int
    trained: CorpusTotals
    retained: CorpusTotals
    types: int

    def map_all(self, func: Callable[[Chunk], Columns], schema_ddl: str) -> DataFrame:
        """Apply ``func`` to every chunk, using counts from the full training set."""
        return _map_chunks(
            self.chunks, self.answers, "trained", self.order, func, schema_ddl
        )

    def map_deleted(
        self, func: Callable[[Chunk], Columns], schema_ddl: str
    ) -> DataFrame:
        """Apply ``func`` to the chunks of the ``DELETED`` split, using counts from the ``RETAINED`` split only."""
        chunks_df = self.chunks.where(col("part") == DatasetSplit.DELETED.value)
        return _map_chunks(
            chunks_df,
            self.answers.where("retained IS NOT NULL"),
            "retained",
            self.order,
            func,
            schema_ddl,
        )


def count_ngrams(
    docs_df: DataFrame, split_col: Column, order: int, tokens_per_chunk: int
) -> NgramCounts:
    """Count the n-grams up to ``order`` in the documents that ``split_col`` assigns to the training set.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token per document. Tokens are identified by
    64-bit hashes. Chunks and hash ranges each hold about ``tokens_per_chunk`` entries, which bounds task size.
    """
    texts_df = docs_df.select(doc_id(), sanitize_text(), split_col.alias("part"))
    chunks_df = map_batches(
        texts_df,
        lambda batches: _build_chunks(batches, tokens_per_chunk),
        _CHUNKS_SCHEMA,
    )
    chunks_df = materialize(
        chunks_df.withColumn("chunk", monotonically_increasing_id())
    )
    split_totals = np.zeros((len(DatasetSplit), 2), np.int64)
    for split, *totals in (
        chunks_df.groupBy("part").agg(F.sum(size("doc_ids")), F.sum("tokens")).collect()
    ):
        split_totals[split] = totals
    shuffle_partitions = int(
        docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = max(
        shuffle_partitions, math.ceil(split_totals[:, 1].sum() / tokens_per_chunk)
    )
    # Materialize each n-gram order in turn, so only one order's requests are on disk at a time.
    response_dfs = [
        materialize(_exchange_ngram_counts(chunks_df, n, num_ranges))
        for n in range(1, order + 1)
    ]
    return NgramCounts(
        chunks=chunks_df,
        answers=reduce(DataFrame.union, response_dfs),
        order=order,
        trained=CorpusTotals(
            *(
                split_totals[DatasetSplit.RETAINED] + split_totals[DatasetSplit.DELETED]
            ).tolist()
        ),
        retained=CorpusTotals(*split_totals[DatasetSplit.RETAINED].tolist()),
        types=response_dfs[0].agg(F.sum("types")).first()[0] or 0,
    )


def _build_chunks(batches: Batches, tokens_per_chunk: int) -> Iterator[Columns]:
    buffers = {}
    for batch in rebatch_by_bytes(batches):
        for split in pc.unique(batch["part"]).to_pylist():
            split_batch = batch.filter(pc.equal(batch["part"], split))
            words = Words.between_spaces(pc.ascii_lower(split_batch["text"]))
            tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
            buffers.setdefault(split, []).append(
                (split_batch["doc_id"].to_pylist(), words.counts + 1, tokens)
            )
            if sum(len(tokens) for _, _, tokens in buffers[split]) >= tokens_per_chunk:
                yield _build_chunk_row(split, buffers.pop(split))
    yield from (_build_chunk_row(split, buffer) for split, buffer in buffers.items())


def _build_chunk_row(
    split: int, buffer: list[tuple[list, np.ndarray, np.ndarray]]
) -> Columns:
    id_batches, lengths, tokens = zip(*buffer, strict=True)
    token_ids, vocabulary = pd.factorize(np.concatenate(tokens))
    return {
        "part": [split],
        "doc_ids": [
            [document_id for id_batch in id_batches for document_id in id_batch]
        ],
        "tokens": [len(token_ids)],
        "lengths": [_compress_integers(np.concatenate(lengths))],
        "vocabulary": [_compress_integers(vocabulary)],
        "token_ids": [_compress_integers(token_ids)],
    }


def _decode_chunk_tokens(
    chunk: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, token_ids, lengths = (
        _decompress_integers(chunk[name][0].as_py())
        for name in ("vocabulary", "token_ids", "lengths")
    )
    return vocabulary[token_ids], lengths_to_offsets(lengths)


def _exchange_ngram_counts(
    chunks_df: DataFrame, order: int, num_ranges: int
) -> DataFrame:
    """Return the corpus counts of the distinct n-grams in each chunk and hash range, in ascending hash order."""
    schema = arrow_schema(_COUNT_RESPONSES_SCHEMA)

    def build_requests(batches: Batches) -> Iterator[Columns]:
        for chunk in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            keys, counts = count_by_value(
                ngram_hashes(*_decode_chunk_tokens(chunk), order)
            )
            range_ids = (keys >> 32) * np.uint64(num_ranges) >> 32
            bounds = find_run_bounds(range_ids)
            yield {
                name: pa.repeat(chunk[name][0], len(bounds) - 1)
                for name in ("chunk", "part")
            } | {
                "range": range_ids[bounds[:-1]],
                "keys": unflatten_bytes(keys, bounds * keys.itemsize),
                "counts": to_varints(counts, bounds),
            }

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        keys, _ = flatten_bytes(requests["keys"].combine_chunks())
        counts, bounds = from_varints(requests["counts"])
        splits = requests["part"].to_numpy()
        lengths = np.diff(bounds)
        _, ngram_ids = np.unique(keys.view(np.uint64), return_inverse=True)
        train_counts = np.bincount(
            ngram_ids, counts * np.repeat(splits != DatasetSplit.UNSEEN, lengths)
        ).astype(np.int64)
        retained_counts = np.bincount(
            ngram_ids, counts * np.repeat(splits == DatasetSplit.RETAINED, lengths)
        ).astype(np.int64)
        is_deleted = splits == DatasetSplit.DELETED
        retained_varints = to_varints(
            retained_counts[ngram_ids[np.repeat(is_deleted, lengths)]],
            lengths_to_offsets(lengths * is_deleted),
        )
        responses = {
            "order": np.full(len(splits), order),
            "trained": to_varints(train_counts[ngram_ids], bounds),
            "retained": pc.if_else(is_deleted, retained_varints, None),
            "types": np.count_nonzero(train_counts) * (np.arange(len(splits)) == 0),
        }
        return pa.table(
            {name: requests[name] for name in ("range", "chunk")} | responses, schema
        )

    requests_df = map_batches(
        chunks_df.drop("doc_ids"), build_requests, _COUNT_REQUESTS_SCHEMA
    )
    return requests_df.groupBy("range").applyInArrow(
        aggregate_counts, _COUNT_RESPONSES_SCHEMA
    )


def _map_chunks(
    chunks_df: DataFrame,
    responses_df: DataFrame,
    count_col: str,
    order: int,
    func: Callable[[Chunk], Columns],
    schema_ddl: str,
) -> DataFrame:
    schema = arrow_schema(schema_ddl)

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        (tokens, bounds), counts = _decode_chunk_tokens(chunk), []
        for n in range(1, order + 1):
            ngram_counts, _ = from_varints(
                responses.filter(pc.equal(responses["order"], n)).sort_by("range")[
                    count_col
                ]
            )
            _, ngram_ids = np.unique(
                ngram_hashes(tokens, bounds, n), return_inverse=True
            )
            counts.append(ngram_counts.astype(np.float64)[ngram_ids])
        return pa.table(
            func(
                Chunk(
                    chunk["part"][0].as_py(), chunk["doc_ids"][0].values, bounds, counts
                )
            ),
            schema,
        )

    counts_df = responses_df.select("chunk", "order", "range", count_col)
    return (
        chunks_df.groupBy("chunk")
        .cogroup(counts_df.groupBy("chunk"))
        .applyInArrow(process_chunk, schema_ddl)
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, after a byte shuffle that groups bytes by significance."""
    width = np.min_scalar_type(values.max()).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_integers(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{compressed[0]}").ravel()
