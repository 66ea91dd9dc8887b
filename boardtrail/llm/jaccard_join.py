"""A self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. An LSH forest generates candidate pairs, whose similarity is then
computed exactly. Pairs are never shuffled: each task emits only the link count of each set and enough edges to
preserve the connected components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, struct

from boardtrail.llm.arrays import lengths_to_run_ids, find_run_bounds
from boardtrail.llm.lsh_forest import TILE_KEYS, LshForest
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    broadcast_if_few,
    doc_id,
    map_batches,
    rebatch_by_bytes,
    rebatch_by_group,
    sanitize_text,
)
from boardtrail.llm.words import Words, ngram_hashes
from boardtrail.operators.graphs import connected_components
from boardtrail.operators.relational import first_per_key, adaptive_skew_join
from boardtrail.session import materialize

_PAIRS_PER_MEMBER = 4
_COLUMNS_PER_STEP = 1024


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    num_trees: int = 32,
    block_members: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and number of other similar rows (``n_links``).

    Two rows are linked if their shingle sets have a Jaccard similarity of at least ``threshold``. A cluster is a
    connected component of links, identified by its smallest id. There are no false positives. A link exactly at the
    threshold is found with probability at least ``recall``, which increases with similarity. Text is lowercased and
    split on ASCII whitespace, and shingles are compared by their 64-bit hashes.

    A text shorter than ``shingle_size`` words forms a single shingle, and long texts are not truncated. Null or blank
    texts have no links. Rows with a null id are excluded from matching and get a null ``class_id``. Duplicate rows are
    linked like any other copies, and different texts with the same id are evaluated separately. Empty input returns
    no rows.
    """
    forest = LshForest.for_recall(threshold, recall, num_trees)
    texts = docs.select(doc_id(), sanitize_text())

    def sketch(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            shingles = build_shingle_sets(batch["text"], shingle_size)
            signatures = {
                "size": list(map(len, shingles)),
                "labels": list(forest.labels(shingles)),
            }
            yield _compute_shingle_digests(batch, shingles) | signatures

    def serialize_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches):
            shingles = build_shingle_sets(batch["text"], shingle_size)
            yield _compute_shingle_digests(batch, shingles) | {
                "shingles": [hashes.tobytes() for hashes in shingles]
            }

    sketches = materialize(
        map_batches(
            texts,
            sketch,
            "doc_id bigint, digest binary, size bigint, labels array<bigint>",
        )
    )
    grouped = sketches.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "digest", "size", "labels"
    )
    sets = grouped.agg(F.min("doc_id").alias("leader"), count("*").alias("copies"))
    sets = materialize(sets.withColumn("member", monotonically_increasing_id()))

    # Shingles are as large as the text, so shuffle them only to tiles where the set has a candidate pair.
    tiles = forest.tiles(sets, block_members).drop("member")
    candidates = materialize(
        _partition_by_tile(tiles).mapInArrow(
            lambda batches: _screen_candidates(batches, forest), tiles.schema
        )
    )
    candidate_ids = materialize(
        candidates.select(col("leader").alias("doc_id")).distinct()
    )
    candidate_texts = texts.join(broadcast_if_few(candidate_ids), "doc_id", "left_semi")
    shingle_sets = map_batches(
        candidate_texts,
        serialize_shingles,
        "doc_id bigint, digest binary, shingles binary",
    )
    enriched = candidates.join(
        shingle_sets.drop("doc_id").dropDuplicates(["digest"]), "digest"
    )
    schema = "digest binary, node bigint, neighbour bigint, links bigint"
    verified = materialize(
        map_batches(
            _partition_by_tile(enriched),
            lambda batches: _verify_candidates(batches, forest),
            schema,
        )
    )

    clusters = connected_components(
        verified.select("node", "neighbour")
    ).withColumnRenamed("node", "leader")
    links = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    summary = (
        sets.select("digest", "leader", "copies")
        .join(links, "digest", "left")
        .join(clusters, "leader", "left")
    )
    return adaptive_skew_join(
        sketches.select("doc_id", "digest"), summary, ["digest"]
    ).selectExpr(
        "doc_id",
        "if(doc_id IS NULL, NULL, coalesce(component, leader, doc_id)) AS class_id",
        "if(doc_id IS NULL, 0, coalesce(copies - 1, 0) + coalesce(links, 0)) AS n_links",
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` cluster, preserving all columns.

    If several rows share that id, the first in text order is kept. All rows with a null id are kept.
    """
    by_id = clusters.groupBy("doc_id").agg(
        F.max(expr("doc_id = class_id")).alias("leads"), count("*").alias("rows")
    )
    affected_ids = materialize(by_id.filter("NOT leads OR rows > 1"))
    duplicates = docs.join(
        broadcast_if_few(affected_ids.filter("leads").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    unique = docs.join(
        broadcast_if_few(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    packed_rows = duplicates.select("doc_id", "text", struct("*").alias("row"))
    return docs.limit(0).unionByName(
        unique.union(first_per_key(packed_rows, ["doc_id"], ["text"]).select("row.*"))
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words.between_spaces(pc.utf8_lower(texts))
    ngrams = ngram_hashes(words.hashes(), words.bounds, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        hashes = np.sort(ngrams[max(start, min(start + shingle_size, end) - 1) : end])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _compute_shingle_digests(batch: pa.RecordBatch, sets: list[np.ndarray]) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
    }


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)


def _screen_candidates(batches: Batches, forest: LshForest) -> Batches:
    for batch, bounds in rebatch_by_group(batches, TILE_KEYS):
        has_candidate = np.zeros(len(batch), bool)
        for left, right in forest.candidates(batch, bounds):
            has_candidate[left] = has_candidate[right] = True
        yield batch.filter(has_candidate)


def _verify_candidates(batches: Batches, forest: LshForest) -> Iterator[Columns]:
    """Yield each linked row's link count and the smallest ``leader`` in its connected component within the tile."""
    for batch, bounds in rebatch_by_group(batches, TILE_KEYS):
        sizes, node_ids, copies = (
            batch[name].to_numpy() for name in ("size", "leader", "copies")
        )
        sets = [
            np.frombuffer(serialized.as_buffer(), np.uint64)
            for serialized in batch["shingles"]
        ]
        left, right = np.hstack(
            [np.array(pairs, np.int32) for pairs in forest.candidates(batch, bounds)]
        )
        is_link = np.zeros(len(left), bool)
        for (start, end), (lo, hi) in zip(
            pairwise(bounds), pairwise(np.searchsorted(left, bounds)), strict=True
        ):
            tile_left, tile_right = left[lo:hi], right[lo:hi]
            intersections = _compute_intersection_sizes(
                sets[start:end], tile_left - start, tile_right - start
            )
            is_link[lo:hi] = (
                intersections / (sizes[tile_left] + sizes[tile_right] - intersections)
                >= forest.threshold
            )
        left, right = left[is_link], right[is_link]
        link_counts = np.bincount(left, copies[right], len(batch)) + np.bincount(
            right, copies[left], len(batch)
        )
        linked_rows = np.flatnonzero(link_counts)
        yield {
            "digest": batch["digest"].take(linked_rows),
            "node": node_ids[linked_rows],
            "neighbour": _min_per_component(node_ids, left, right)[linked_rows],
            "links": link_counts[linked_rows].astype(np.int64),
        }


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair, using incidence matrix products when there are many pairs."""
    if len(left) <= _PAIRS_PER_MEMBER * len(sets):
        pairs = zip(left, right, strict=True)
        return np.array(
            [
                len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                for i, j in pairs
            ]
        )
    shingles = np.concatenate(sets)
    sort_order = np.argsort(shingles)
    frequencies = np.diff(find_run_bounds(shingles[sort_order]))
    rows = lengths_to_run_ids([len(hashes) for hashes in sets])[sort_order][
        np.repeat(frequencies > 1, frequencies)
    ]
    chunk_ids, columns = np.divmod(
        lengths_to_run_ids(frequencies[frequencies > 1]), _COLUMNS_PER_STEP
    )
    intersections = np.zeros(len(left))
    for start, end in pairwise(find_run_bounds(chunk_ids)):
        incidence = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersections += (incidence @ incidence.T)[left, right]
    return intersections


def _min_per_component(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` in each row's connected component, given the edges ``(left, right)``."""
    roots = np.arange(len(values))
    while len(left):
        np.minimum.at(
            roots, np.maximum(left, right), np.minimum(left, right).astype(roots.dtype)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
        needs_merge = roots[left] != roots[right]
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
    min_values = values.copy()
    np.minimum.at(min_values, roots, values)
    return min_values[roots]
