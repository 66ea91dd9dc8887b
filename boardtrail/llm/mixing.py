"""Block-level mixing of sources to target weights.

Each source's documents are concatenated and split into blocks of a fixed number of words. Every output shard samples
a block count per source, a keyed permutation maps a source's n-th slot to a block index, and a join on that index
fills the slots. Planning uses only word counts; text is shuffled only when the output is requested.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from boardtrail.llm.arrays import lengths_to_run_ids, concat_ranges, hash_integers
from boardtrail.llm.tasks import (
    Batches,
    Columns,
    broadcast_if_few,
    batch_to_dict,
    doc_id,
    map_batches,
    map_text,
    rebatch_by_bytes,
    sanitize_text,
)
from boardtrail.llm.words import Words
from boardtrail.session import materialize, create_small_df

Weights = Mapping[str | None, float]

_SHARDS_PER_STRIPE = 16
_FEISTEL_ROUNDS = 6
_SLOTS_SCHEMA = "shard bigint, slot int, source_index int, epoch int, block bigint, block_size bigint"
_PIECES_TYPE = "array<struct<epoch: int, first_word: bigint, words: bigint, shard: bigint, slot: int, position: bigint>>"


@dataclass(frozen=True)
class MixPlan:
    """Assignment of documents to the slots of a mixed corpus.

    ``placed`` has a row per document with its ``size`` and its ``start`` offset within its source. ``pieces`` has a
    row for each span of a document's words that is assigned to a slot.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and the words ``taken``, including repeats."""
        usage_df = self.pieces.groupBy("key").agg(F.sum("words").alias("taken"))
        return self.placed.join(usage_df, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "key.source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixed corpus with one block per ``shard`` and ``slot``: its ``source``, ``doc_ids`` and ``text``."""
        pieces_df = self._with_texts().select(
            "doc_id", "source", inline(arrays_zip("pieces", "texts"))
        )
        sorted_pieces = array_sort(
            collect_list(struct("pieces.position", "doc_id", "texts"))
        )
        return (
            pieces_df.groupBy("pieces.shard", "pieces.slot", "source")
            .agg(sorted_pieces.alias("parts"))
            .selectExpr(
                "shard",
                "slot",
                "source",
                "parts.doc_id AS doc_ids",
                "array_join(parts.texts, '\n') AS text",
            )
        )

    def documents(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the mixed corpus by document: ``doc_id``, ``source``, ``epoch``, ``text`` and the ``carry`` columns.

        A document has a row for each epoch that samples any part of it. The text is unchanged if the epoch samples
        all its blocks, and otherwise contains the sampled pieces in order.
        """
        epoch_texts = zip_with(
            "pieces",
            "texts",
            lambda piece, text: when(piece.epoch == col("epoch"), text),
        )
        epochs_df = self._with_texts(carry).withColumn(
            "epoch", explode(array_distinct("pieces.epoch"))
        )
        passthrough_cols = [col("carried")[name].alias(name) for name in carry]
        return epochs_df.select(
            "doc_id",
            "source",
            "epoch",
            array_join(epoch_texts, "").alias("text"),
            *passthrough_cols,
        )

    def _with_texts(self, carry: Sequence[str] = ()) -> DataFrame:
        piece = struct("epoch", "first_word", "words", "shard", "slot", "position")
        pieces_df = self.pieces.groupBy("key").agg(
            array_sort(collect_list(piece)).cast(_PIECES_TYPE).alias("pieces")
        )
        docs_df = self.docs.select(
            _document_key(), sanitize_text(), struct("doc_id", *carry).alias("carried")
        )
        joined_df = docs_df.dropDuplicates(["key"]).join(pieces_df, "key")
        flat_df = joined_df.select(
            "key.doc_id", "key.source", "carried", "pieces", "text"
        )
        return map_batches(
            flat_df,
            _extract_text_pieces,
            f"{flat_df.drop('text').schema.toNullable().toDDL()}, texts array<string>",
        )


def mix_sources(
    docs_df: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs_df`` by ``source``, targeting ``share`` times the input word count.

    ``weights`` maps sources to weights, or is a callable that builds the map from the sources in code point order,
    null last. Sources without a weight are excluded. No source is read more than ``max_epochs`` times; any shortfall
    is redistributed to the others by weight. Targets are met to the nearest word, so a source may have one partial
    block in addition to its final block. The weights and per-source totals are held on the driver.

    Words are delimited by ASCII whitespace. Null is a valid source or id. Null or blank texts have size 0 and are
    never sampled; long texts span multiple blocks. Rows are deduplicated by id, source and text. Empty input gives
    an empty mix. The result depends on the rows and ``seed``, not on their partitioning.
    """
    spark = docs_df.sparkSession
    word_count = map_text(
        "text", lambda texts: pa.array(Words.between_spaces(texts).counts), "bigint"
    )
    doc_sizes_df = materialize(
        docs_df.select(_document_key(), word_count.alias("size")).distinct()
    )
    source_totals = (
        doc_sizes_df.groupBy("key.source")
        .agg(F.sum("size").alias("size"), count("*").alias("documents"))
        .collect()
    )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    sources = [row.source for row in source_totals]
    weight_by_source = weights(sources) if callable(weights) else weights
    source_sizes = np.array([row.size for row in source_totals], np.int64)
    source_weights = np.array(
        [weight_by_source.get(source, 0) for source in sources], float
    )
    targets = allocate_capped_targets(
        source_weights, source_sizes * float(max_epochs), share * source_sizes.sum()
    )

    sources_df = create_small_df(
        spark,
        (
            (row.source, index, row.size, targets[index], math.isqrt(row.documents))
            for index, row in enumerate(source_totals)
        ),
        "source string, source_index int, source_size bigint, target double, lanes bigint",
    )
    joined_df = doc_sizes_df.join(
        broadcast_if_few(sources_df), col("key.source").eqNullSafe(sources_df.source)
    )
    offsets_df = materialize(_assign_word_offsets(joined_df, seed))
    slots_df = _sample_slots(
        spark,
        source_sizes,
        np.rint(targets).astype(np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    return MixPlan(
        docs_df,
        offsets_df,
        _assign_documents_to_slots(offsets_df, slots_df, block_words),
    )


def allocate_capped_targets(
    weights: np.ndarray, limits: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, capping each target at its limit and redistributing the excess."""
    if (weights < 0).any():
        raise ValueError("Weights must not be negative")
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_limit = targets > limits
        if not exceeds_limit.any():
            break
        targets[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next larger power of four, with cycle walking until the value is in range.
    """
    values = indices.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                hash_integers(right + hash_integers(keys[pending] + round_index)) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


def _document_key() -> Column:
    source = col("source").cast("string").alias("source")
    return struct(doc_id(), source, xxhash64("text").alias("version")).alias("key")


def _assign_word_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Compute each document's ``start`` offset: the number of words before it in its source.

    A source's n documents are hashed into about sqrt(n) buckets (the ``lane`` column), so both cumulative sums run
    over window partitions of about sqrt(n) rows.
    """
    bucketed_df = doc_sizes_df.withColumn(
        "lane", pmod(xxhash64("key", lit(seed)), "lanes")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_index").orderBy("lane")
    ) - col("words")
    bucket_totals_df = bucketed_df.groupBy("source_index", "lane").agg(
        F.sum("size").alias("words")
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("source_index", "lane").orderBy("key")
    ) - col("size")
    return bucketed_df.join(
        bucket_totals_df.withColumn("lane_start", bucket_offset),
        ["source_index", "lane"],
    ).select(
        "key",
        "source_index",
        "size",
        "source_size",
        "target",
        (col("lane_start") + offset_in_bucket).alias("start"),
    )


def _sample_slots(
    spark: SparkSession,
    source_sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Sample a source block for every slot of every shard.

    Shards are grouped into stripes, each with a fixed share of every source's quota, so tasks sample them independently.
    """
    full_epochs, remainder = np.divmod(targets, np.maximum(source_sizes, 1))
    num_blocks = -(-source_sizes // block_words)
    num_full_blocks = source_sizes // block_words
    quotas = (full_epochs * num_blocks - (-remainder // block_words)).tolist()
    slots_per_stripe = _SHARDS_PER_STRIPE * shard_blocks

    def select_blocks(source: np.ndarray, sample_index: np.ndarray) -> Columns:
        epoch, index = np.divmod(sample_index, num_blocks[source])
        remaining_words = (
            np.minimum(
                source_sizes[source], targets[source] - epoch * source_sizes[source]
            )
            - index * block_words
        )
        is_full = index < num_full_blocks[source]
        keys = hash_integers(
            hash_integers(source + (seed << 32)) + epoch.astype(np.uint64)
        )
        index[is_full] = permute(
            index[is_full], num_full_blocks[source][is_full], keys[is_full]
        )
        return {
            "source_index": source,
            "epoch": epoch,
            "block": index,
            "block_size": np.minimum(remaining_words, block_words),
        }

    def sample_stripes(batches: Batches) -> Iterator[Columns]:
        for stripe_start in (
            start for batch in batches for start in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([seed, stripe_start])
            stripe_end = min(stripe_start + slots_per_stripe, sum(quotas))
            offsets = _apportion(stripe_start, quotas)
            end_offsets = _apportion(stripe_end, quotas)
            for shard_start in range(stripe_start, stripe_end, shard_blocks):
                num_slots = min(shard_blocks, stripe_end - shard_start)
                counts = _sample_source_counts(rng, num_slots, end_offsets - offsets)
                slot_cols = {
                    "shard": np.full(num_slots, shard_start // shard_blocks),
                    "slot": rng.permutation(num_slots),
                }
                yield slot_cols | select_blocks(
                    lengths_to_run_ids(counts), concat_ranges(offsets, counts)
                )
                offsets += counts

    return map_batches(
        spark.range(0, sum(quotas), slots_per_stripe), sample_stripes, _SLOTS_SCHEMA
    )


def _apportion(num_slots: int, quotas: list[int]) -> np.ndarray:
    """Allocate the first ``num_slots`` slots by quota. Allocations sum to ``num_slots`` and never decrease as it grows."""
    allocations, remaining_quota = [], sum(quotas)
    for quota in quotas:
        allocations.append(num_slots * quota // max(remaining_quota, 1))
        num_slots = num_slots - allocations[-1]
        remaining_quota = remaining_quota - quota
    return np.array(allocations)


def _sample_source_counts(
    rng: np.random.Generator, num_slots: int, remaining_quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's remaining quota, resampling any excess."""
    counts = np.zeros_like(remaining_quotas)
    while num_unfilled := num_slots - counts.sum():
        capacity = remaining_quotas - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, capacity / capacity.sum()), capacity
        )
    return counts


def _assign_documents_to_slots(
    offsets_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    block_indices = expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    doc_blocks_df = offsets_df.filter("size > 0").withColumn(
        "block", explode(block_indices)
    )
    # Force a sort-merge join: Spark estimates the size of slots_df from its few input stripes and would always broadcast it.
    joined_df = doc_blocks_df.join(slots_df.hint("merge"), ["source_index", "block"])
    block_start = col("block") * block_words
    start = greatest("start", block_start)
    end = least(col("start") + col("size"), block_start + col("block_size"))
    span_cols = {
        "position": start - block_start,
        "first_word": start - col("start"),
        "words": end - start,
    }
    return (
        joined_df.withColumns(span_cols)
        .filter("words > 0")
        .select("key", "shard", "slot", "epoch", *span_cols)
    )


def _extract_text_pieces(batches: Batches) -> Iterator[Columns]:
    """Extract each piece's text, keeping trailing whitespace so that concatenating all pieces restores the original."""
    for batch in rebatch_by_bytes(batches):
        words = Words.between_spaces(batch["text"])
        texts = []
        data = words.data.tobytes()
        for row, pieces in enumerate(batch["pieces"].to_pylist()):
            byte_offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]],
                words.offsets[row + 1] - 1,
            )
            byte_offsets[0] = words.offsets[row]
            spans = (
                (piece["first_word"], piece["first_word"] + piece["words"])
                for piece in pieces
            )
            texts.append(
                [data[byte_offsets[start] : byte_offsets[end]] for start, end in spans]
            )
        yield batch_to_dict(batch) | {"texts": texts}
