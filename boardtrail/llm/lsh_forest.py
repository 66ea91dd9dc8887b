"""MinHash LSH forest, with signature prefix tries stored as sorted labels.

A set's label in a tree packs several MinHash symbols into one integer, so a trie node is a range of sorted labels and
similar sets share long prefixes. See Bawa, Condie and Ganesan, "LSH Forest" (2005).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
)

from boardtrail.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_run_bounds,
    hash_integers,
)
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    lists_to_matrix,
    rebatch_by_group,
)

TILE_KEYS = ("tree", "node", "low_block", "high_block")

_LABEL_BITS = 63
_MAX_PREFIX_LENGTH = 9
_SPARSE_NODE = 16
_BLOCK_SHINGLES = 1 << 20
_PAIRS_PER_STEP = 1 << 15
_SCREENING_RISK = 1e-8


@dataclass(frozen=True)
class LshForest:
    """Forest of ``trees`` tries with ``depth`` symbols per label, for finding pairs with similarity >= ``threshold``."""

    threshold: float
    trees: int
    depth: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, trees: int) -> LshForest:
        """Build a forest with the longest prefix that achieves ``recall`` for pairs at the similarity threshold."""
        for depth in range(_MAX_PREFIX_LENGTH, 0, -1):
            if 1 - (1 - threshold**depth) ** trees >= recall:
                return cls(threshold, trees, depth)
        raise ValueError(
            f"{trees} trees cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    @property
    def symbol_bits(self) -> int:
        return _LABEL_BITS // self.depth

    @property
    def root_depth(self) -> int:
        """Minimum prefix length. It spans about 40 bits, so unrelated sets rarely collide."""
        return math.ceil(2 * self.depth / 3)

    def labels(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's label in each tree. Labels of empty sets are not meaningful."""
        hashes = (
            np.concatenate([*shingle_sets, np.zeros(0, np.uint64)]) >> 32 | 1
        ).astype(np.uint32)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(hashes)
        multipliers = (
            hash_integers(np.arange(1, self.trees * self.depth + 1)) | 1
        ).astype(np.uint32)
        minhashes = np.zeros((len(multipliers), len(shingle_sets)), np.uint64)
        minhashes[:, sizes > 0] = [
            np.minimum.reduceat(np.multiply(hashes, factor, permuted), starts)
            for factor in multipliers
        ]
        symbols = (
            (hash_integers(minhashes) >> 64 - self.symbol_bits)
            .astype(np.int64)
            .T.reshape(len(shingle_sets), self.trees, -1)
        )
        return (symbols << self.symbol_bits * np.arange(self.depth)).sum(axis=2)

    def tiles(self, sets_df: DataFrame, members_per_block: int) -> DataFrame:
        """Replicate each ``member`` of ``sets_df`` to every tile in which it is compared with other members.

        A node's members are hashed into blocks of about ``members_per_block``, and each pair of blocks is a tile, so
        no task holds a whole large node. ``depths`` is the prefix length the member must match in each tree.
        """
        leaves_df = sets_df.select(
            "member", "size", posexplode("labels").alias("tree", "label")
        )
        assignments_df = leaves_df.drop("size").join(
            self._shared_nodes(leaves_df, members_per_block), ["tree", "label"]
        )
        nodes_by_tree = map_from_entries(
            collect_list(struct("tree", struct("depth", "blocks")))
        )
        members_df = sets_df.join(
            assignments_df.groupBy("member").agg(nodes_by_tree.alias("nodes")), "member"
        )
        depths = transform(
            "labels",
            lambda _, tree: coalesce(col("nodes")[tree]["depth"], lit(self.depth)),
        )
        suffix_bits = f"{self.symbol_bits} * ({self.depth} - place.depth)"
        return (
            members_df.withColumn("depths", depths.cast("array<tinyint>"))
            .select(*sets_df.columns, "depths", explode("nodes").alias("tree", "place"))
            .withColumn("block", pmod(F.hash("member"), col("place.blocks")))
            .withColumn("other", explode(sequence(lit(0), col("place.blocks") - 1)))
            .selectExpr(
                *sets_df.columns,
                "depths",
                "block",
                "tree",
                f"shiftleft(shiftright(labels[tree], {suffix_bits}), {suffix_bits}) AS node",
                "least(block, other) AS low_block",
                "greatest(block, other) AS high_block",
            )
        )

    def candidates(
        self, rows: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of row indices from complete tiles, ordered by left index.

        A pair is emitted only for the first tree in which it shares a node, which deduplicates pairs across trees.
        Pairs are pruned if their size ratio is too low, or if far fewer symbols match than expected at the threshold.
        """
        tree, size, block = (
            rows[name].to_numpy() for name in ("tree", "size", "block")
        )
        is_diagonal = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
        labels = lists_to_matrix(rows["labels"])
        suffix_bits = self.symbol_bits * (
            self.depth - lists_to_matrix(rows["depths"]).astype(np.int64)
        )
        nodes = (labels >> suffix_bits << suffix_bits).T.copy()
        symbol_mask = (1 << self.symbol_bits) - 1
        levels = (
            labels >> self.symbol_bits * level & symbol_mask
            for level in range(self.depth)
        )
        symbols = np.hstack(
            [level.astype(np.min_scalar_type(symbol_mask)) for level in levels]
        )
        pair_counts = (
            np.repeat(tile_bounds[1:], np.diff(tile_bounds)) - np.arange(len(rows)) - 1
        )
        min_matches = self._fewest_agreements()
        for row_slice in slice_by_weight(pair_counts, _PAIRS_PER_STEP):
            indices = np.arange(row_slice.start, row_slice.stop)
            left = np.repeat(indices, pair_counts[row_slice])
            right = concat_ranges(indices + 1, pair_counts[row_slice])
            keep = (
                np.minimum(size[left], size[right])
                / np.maximum(size[left], size[right])
                >= self.threshold
            )
            keep &= is_diagonal[left] | (block[left] != block[right])
            for prior_tree in range(tree[row_slice].max()):
                left, right = left[keep], right[keep]
                keep = (tree[left] <= prior_tree) | (
                    nodes[prior_tree][left] != nodes[prior_tree][right]
                )
            left, right = left[keep], right[keep]
            keep = (
                np.count_nonzero(symbols[left] == symbols[right], axis=1) >= min_matches
            )
            yield left[keep], right[keep]

    def _fewest_agreements(self) -> int:
        """Return the Hoeffding lower bound on matching symbols at the threshold, with miss rate below ``_SCREENING_RISK``."""
        num_symbols = self.trees * self.depth
        return int(
            num_symbols * self.threshold
            - math.sqrt(-num_symbols * math.log(_SCREENING_RISK) / 2)
        )

    def _shared_nodes(self, leaves_df: DataFrame, members_per_block: int) -> DataFrame:
        """Return the node ``depth`` and ``blocks`` for each ``tree`` and ``label`` whose node has multiple members.

        Dense regions of a trie keep the longest prefix that gives the target recall. Sparse regions use a shorter
        prefix, which adds few comparisons and greatly reduces false negatives. Equal labels are aggregated first, so
        the number of rows per root is bounded by the number of possible label suffixes.
        """

        def assign_node_depths(batches: Batches) -> Iterator[Columns]:
            for batch, _ in rebatch_by_group(batches, ["tree", "root"]):
                tree = batch["tree"].to_numpy()
                label = batch["label"].to_numpy()
                leaf_counts = np.array([batch["members"], batch["shingles"]])
                depth, node_counts = np.full(len(batch), self.depth), leaf_counts.copy()
                for prefix_length in range(self.depth - 1, self.root_depth - 1, -1):
                    bounds = find_run_bounds(
                        tree, label >> self.symbol_bits * (self.depth - prefix_length)
                    )
                    subtree_counts = np.repeat(
                        np.add.reduceat(leaf_counts, bounds[:-1], axis=1),
                        np.diff(bounds),
                        axis=1,
                    )
                    is_sparse = subtree_counts[0] <= _SPARSE_NODE
                    depth[is_sparse], node_counts[:, is_sparse] = (
                        prefix_length,
                        subtree_counts[:, is_sparse],
                    )
                num_blocks = np.maximum(
                    -(-node_counts[0] // members_per_block),
                    np.minimum(-(-node_counts[1] // _BLOCK_SHINGLES), node_counts[0]),
                )
                columns = {
                    "tree": tree,
                    "label": label,
                    "depth": depth,
                    "blocks": num_blocks,
                }
                yield {
                    name: values[node_counts[0] > 1] for name, values in columns.items()
                }

        counts_df = leaves_df.groupBy("tree", "label").agg(
            count("*").alias("members"), F.sum("size").alias("shingles")
        )
        with_root_df = counts_df.withColumn(
            "root",
            shiftright("label", self.symbol_bits * (self.depth - self.root_depth)),
        )
        tries_df = with_root_df.repartition("tree", "root").sortWithinPartitions(
            "root", "tree", "label"
        )
        return map_batches(
            tries_df,
            assign_node_depths,
            "tree int, label bigint, depth int, blocks int",
        )
