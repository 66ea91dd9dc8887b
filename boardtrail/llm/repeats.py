"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A *window* is a fixed-length byte substring, and its *anchor* (minimizer) is the minimum hash over the shorter
substrings inside it. Equal windows have equal anchors, so suffixes can be partitioned by anchor without missing any
match. Adjacent windows usually share an anchor and are shuffled as one *segment*. A segment whose anchor occurs only
once contains no repeat, so its bytes are never shuffled. Hashes are only used for routing: matching compares raw bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    struct,
    xxhash64,
)

from boardtrail.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_run_ids,
    slice_by_weight,
    concat_ranges,
    hash_integers,
    count_by_value,
)
from boardtrail.llm.suffixes import longest_previous_factors
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    doc_id,
    map_batches,
    rebatch_by_bytes,
    rebatch_by_group,
)
from boardtrail.llm.words import flatten_bytes, sliding_uint64_windows
from boardtrail.session import materialize

_DOCUMENT_KEYS = ["place", "version"]
_MIN_REPEAT_LENGTH = 8
_RUN_WINDOWS = 1024
_HASH_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 16
_WINDOWS_SCHEMA = "place bigint, version bigint, first bigint, windows bigint"
_SEGMENTS_SCHEMA = "place bigint, version bigint, first bigint, anchor bigint, bytes binary, copies bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    keep_first: bool = True,
    max_anchor_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, UTF-8 ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also starts earlier in the corpus, ordered by
    ``doc_id`` and position. If ``keep_first`` is false, the first occurrence is removed too. Matches may overlap or
    occur within one document, but never cross a document boundary. A span can split a multi-byte character, so
    ``kept`` is binary. No single anchor sends much more than ``max_anchor_bytes`` to a task.

    Null text is treated as empty, and text is never truncated. Null ids sort first. Rows that share an id are ordered
    by a hash of their text; rows with the same id and text are duplicates of each other and get the same result.
    Empty input returns no rows.
    """
    if length < _MIN_REPEAT_LENGTH:
        raise ValueError(f"Repeats must be at least {_MIN_REPEAT_LENGTH} bytes long")
    texts = docs.select(
        doc_id(),
        coalesce(doc_id(), lit(-(2**63))).alias("place"),
        xxhash64("doc_id", "text").alias("version"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    widths = [
        max(_MIN_REPEAT_LENGTH, length * percent // 100)
        for percent in (16, 64, 94, 100)
    ]
    candidates = materialize(_find_candidate_runs(texts, length, widths[0]))
    segments = map_batches(
        texts.join(candidates, _DOCUMENT_KEYS),
        lambda batches: _extract_segments(batches, length),
        _SEGMENTS_SCHEMA,
    )
    partitioned = _rebalance_segments(
        segments, length, widths[1:], max_anchor_bytes
    ).repartition("anchor")
    sorted_segments = partitioned.sortWithinPartitions(
        "anchor", *_DOCUMENT_KEYS, "first"
    )
    retained = map_batches(
        sorted_segments,
        lambda batches: _find_retained_windows(batches, length, keep_first),
        _WINDOWS_SCHEMA,
    )
    retained_by_doc = retained.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list(struct("first", "windows")).alias("spared")
    )
    annotated = texts.join(candidates, _DOCUMENT_KEYS, "left").join(
        materialize(retained_by_doc), _DOCUMENT_KEYS, "left"
    )
    return map_batches(
        annotated,
        lambda batches: _remove_repeated_spans(batches, length),
        _RESULT_SCHEMA,
    )


def _find_candidate_runs(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once in the corpus."""

    def extract_runs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows, runs = _find_anchor_runs(batch["bytes"], length, width)
            yield {name: batch[name].take(rows) for name in _DOCUMENT_KEYS} | runs

    runs = materialize(
        map_batches(
            texts, extract_runs, f"{_WINDOWS_SCHEMA}, anchor bigint, occurrences bigint"
        )
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    candidates = runs.join(
        materialize(repeated_anchors.select("anchor")), "anchor", "left_semi"
    )
    return candidates.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(struct("first", "windows", "anchor")).alias("runs")
    )


def _rebalance_segments(
    segments: DataFrame, length: int, widths: list[int], max_anchor_bytes: int
) -> DataFrame:
    """Deduplicate segments, keeping the earliest position and a count of ``copies``, and split skewed anchors.

    Segments with a skewed anchor, such as a line shared by many documents, are re-split using wider anchors, which
    include more distinguishing context. The widest anchor is the whole window.
    """

    def resplit_segments(batches: Batches, width: int) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, _HASH_BATCH_BYTES, "bytes"):
            rows, runs = _find_anchor_runs(batch["bytes"], length, width)
            overrides = {
                "first": runs["first"] + batch["first"].to_numpy()[rows],
                "copies": batch["copies"].take(rows),
            }
            yield _build_segment_columns(batch, rows, runs, length) | overrides

    balanced_dfs = []
    for width in [*widths, None]:
        earliest = F.min(struct(*_DOCUMENT_KEYS, "first")).alias("earliest")
        aggregated = segments.groupBy("anchor", "bytes").agg(
            earliest, F.sum("copies").alias("copies")
        )
        distinct = materialize(
            aggregated.selectExpr(
                "anchor", "earliest.*", "bytes", "copies", "length(bytes) AS size"
            )
        )
        anchor_sizes = distinct.groupBy("anchor").agg(F.sum("size").alias("load"))
        if (
            width is None
            or (
                skewed_anchors := materialize(
                    anchor_sizes.filter(col("load") > max_anchor_bytes)
                )
            ).isEmpty()
        ):
            break
        balanced_dfs.append(distinct.join(skewed_anchors, "anchor", "left_anti"))
        skewed_segments = distinct.join(skewed_anchors, "anchor", "left_semi")
        segments = map_batches(
            skewed_segments,
            lambda batches, width=width: resplit_segments(batches, width),
            _SEGMENTS_SCHEMA,
        )
    return reduce(DataFrame.union, balanced_dfs, distinct)


def _find_anchor_runs(
    values: pa.Array, length: int, width: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Find runs of windows that share an anchor, returning each one's row, ``first`` offset, ``windows`` and ``anchor``.

    ``occurrences`` may overcount, but always exceeds 1 if the anchor's substring occurs twice within the run.
    """
    data, offsets = flatten_bytes(values)
    boundaries = np.union1d(offsets, offsets - length + 1)
    block_runs = [np.zeros((4, 0), np.int64)]
    for start in range(0, len(data) - length + 1, _HASH_BATCH_BYTES):
        block = data[start : start + _HASH_BATCH_BYTES + length - 1]
        hashes = _widen(
            lambda left, right: left * GOLDEN_GAMMA ^ right,
            hash_integers(sliding_uint64_windows(block)[:-7]),
            8,
            width,
        )
        anchors = _widen(np.minimum, hashes, 1, length - width + 1)
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[
            boundaries[
                slice(*np.searchsorted(boundaries, [start, start + len(anchors)]))
            ]
            - start
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        run_anchors = anchors[run_bounds[:-1]]
        unique_hashes, counts = count_by_value(hashes[hashes <= run_anchors.max()])
        block_runs.append(
            [
                run_bounds[:-1] + start,
                np.diff(run_bounds),
                run_anchors.view(np.int64),
                counts[np.searchsorted(unique_hashes, run_anchors)],
            ]
        )
    run_starts, window_counts, run_anchors, occurrences = np.hstack(block_runs)
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    chunk_counts = -(-window_counts // _RUN_WINDOWS) * (
        run_starts + length <= offsets[rows + 1]
    )
    run_ids = lengths_to_run_ids(chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * _RUN_WINDOWS
    return rows[run_ids], {
        "first": (run_starts - offsets[rows])[run_ids] + chunk_offsets,
        "windows": np.minimum(window_counts[run_ids] - chunk_offsets, _RUN_WINDOWS),
        "anchor": run_anchors[run_ids],
        "occurrences": occurrences[run_ids],
    }


def _widen(combine, values: np.ndarray, width: int, target_width: int) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _extract_segments(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, column="bytes"):
        rows, flat_runs = (
            pc.list_parent_indices(batch["runs"]).to_numpy(),
            batch["runs"].flatten(),
        )
        runs = {
            name: flat_runs.field(name).to_numpy()
            for name in ("first", "windows", "anchor")
        }
        yield _build_segment_columns(batch, rows, runs, length) | {
            "copies": np.ones(len(rows), np.int64)
        }


def _build_segment_columns(
    batch: pa.RecordBatch, rows: np.ndarray, runs: dict[str, np.ndarray], length: int
) -> dict:
    data, offsets = flatten_bytes(batch["bytes"])
    starts = offsets[rows] + runs["first"]
    content = data.tobytes()
    byte_ranges = zip(
        starts.tolist(), (starts + runs["windows"] + length - 1).tolist(), strict=True
    )
    segments = [content[start:end] for start, end in byte_ranges]
    return (
        {name: batch[name].take(rows) for name in _DOCUMENT_KEYS}
        | runs
        | {"bytes": segments}
    )


def _find_retained_windows(
    batches: Batches, length: int, keep_first: bool
) -> Iterator[Columns]:
    """Yield the runs of windows to retain. Only the earliest copy of a segment can contain any.

    Each anchor's segments arrive in corpus order, so an earlier match in their bytes is also earlier in the corpus.
    """
    for batch, bounds in rebatch_by_group(batches, ["anchor"]):
        is_eligible = keep_first | (batch["copies"].to_numpy() == 1)
        has_eligible = np.logical_or.reduceat(is_eligible, bounds[:-1])
        group_starts = bounds[:-1][has_eligible]
        group_sizes = np.diff(bounds)[has_eligible]
        for group_slice in slice_by_weight(
            np.add.reduceat(batch["size"].to_numpy(), bounds[:-1])[has_eligible],
            _SORT_BATCH_BYTES,
        ):
            selected_rows = concat_ranges(
                group_starts[group_slice], group_sizes[group_slice]
            )
            chunk = batch.take(selected_rows)
            data, offsets = flatten_bytes(chunk["bytes"])
            is_window_start = np.zeros(len(data), bool)
            is_window_start[
                concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
            ] = True
            match_lengths, match_positions = longest_previous_factors(
                data, is_window_start, length
            )
            is_retained = (
                is_window_start
                & (match_lengths < length)
                & np.repeat(is_eligible[selected_rows], np.diff(offsets))
            )
            if not keep_first:
                is_retained[match_positions[match_lengths == length]] = False
            starts, ends = _find_true_runs(is_retained)
            rows = np.searchsorted(offsets, starts, "right") - 1
            starts_in_doc = starts - offsets[rows] + chunk["first"].to_numpy()[rows]
            yield {name: chunk[name].take(rows) for name in _DOCUMENT_KEYS} | {
                "first": starts_in_doc,
                "windows": ends - starts,
            }


def _remove_repeated_spans(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, column="bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        is_repeat = np.zeros(len(data), bool)
        for name, flag in (("runs", True), ("spared", False)):
            flat_runs = batch[name].flatten()
            run_starts = (
                offsets[pc.list_parent_indices(batch[name]).to_numpy()]
                + flat_runs.field("first").to_numpy()
            )
            is_repeat[
                concat_ranges(run_starts, flat_runs.field("windows").to_numpy())
            ] = flag
        retained_bytes, spans = batch["bytes"].to_pylist(), [
            [] for _ in range(len(batch))
        ]
        starts, ends = _find_true_runs(is_repeat)
        rows = np.searchsorted(offsets, starts, "right") - 1
        repeat_ranges = np.column_stack(
            [rows, starts - offsets[rows], ends + length - 1 - offsets[rows]]
        )
        for row, start, end in repeat_ranges.tolist():
            extends_previous = spans[row] and start <= spans[row][-1][1]
            spans[row].append((spans[row].pop()[0] if extends_previous else start, end))
        for row in np.unique(rows):
            bounds = [0, *(bound for span in spans[row] for bound in span), None]
            retained_bytes[row] = b"".join(
                retained_bytes[row][begin:end]
                for begin, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": spans,
            "kept": retained_bytes,
        }


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2]
