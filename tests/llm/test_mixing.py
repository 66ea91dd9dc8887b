"""Tests for source mixing: target allocation, blocks and output documents."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from boardtrail.llm.mixing import allocate_capped_targets, mix_sources, permute
from boardtrail.llm.queries import repeating_weights
from tests.llm.corpus import documents, words
from tests.support import collect_records, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
OPTIONS = {"block_words": 16, "shard_blocks": 8}


@pytest.fixture(scope="module")
def rows():
    """Build rows in which each word encodes its document ID and position, so it can be traced through the mix."""
    rng = Random(1)
    doc_specs = (
        [("Z", 30)] * 2
        + [("big", rng.randrange(90)) for _ in range(60)]
        + [("é", 2500)]
        + [(None, 70)] * 20
    )
    generated_rows = [
        (n, "\n ".join(f"{n}:{i}" for i in range(size)), source)
        for n, (source, size) in enumerate(doc_specs)
    ]
    return [
        *generated_rows,
        (900, None, "big"),
        (901, " ", "blank"),
        (None, "None:0 None:1", "Z"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        documents(spark, rows + rows[:3], DOCUMENT_SCHEMA), repeating_weights, **OPTIONS
    )


def test_excess_above_caps_is_redistributed():
    assert allocate_capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10.0, 45, 300, 9]), 100
    ).tolist() == [10, 45, 45, 0]
    assert allocate_capped_targets(np.ones(2), np.array([1.0, 2]), 100).tolist() == [
        1,
        2,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_contain_each_index_once(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0].tolist() != permutations[1].tolist()


def test_each_source_meets_its_target(mix, rows):
    usage = collect_records(mix.usage())
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in usage)
    targets = {row["source"]: row["target"] for row in usage}
    assert (targets["Z"], targets["blank"]) == (3 * 62, 0)
    assert targets["big"] / 2 == pytest.approx(targets["é"] / 5) == targets[None] / 2
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in usage))
    for source, target in targets.items():
        assert sum(row["taken"] for row in usage if row["source"] == source) == round(
            target
        )


def test_block_and_document_word_counts_match_usage(mix, rows):
    blocks = collect_records(mix.blocks())
    mixed_docs = collect_records(mix.documents(carry=["label"]))
    block_word_counts = Counter(
        word for block in blocks for word in words(block["text"])
    )
    assert block_word_counts == Counter(
        word for row in mixed_docs for word in words(row["text"])
    )
    usage_counts = Counter(
        {str(row["doc_id"]): row["taken"] for row in collect_records(mix.usage())}
    )
    assert (
        Counter(word.partition(":")[0] for word in block_word_counts.elements())
        == usage_counts
    )
    assert [row["text"] for row in mixed_docs if row["doc_id"] == 0] == [rows[0][1]] * 3
    assert len({(block["shard"], block["slot"]) for block in blocks}) == len(blocks)
    assert sum(len(words(block["text"])) != 16 for block in blocks) <= 3 * 4


def test_shards_are_full_and_vary_in_source_distribution(mix):
    slots = collect_sorted_tuples(
        mix.pieces.select("shard", "slot", "key.source").distinct()
    )
    shard_sizes = Counter(shard for shard, _, _ in slots)
    assert shard_sizes == Counter(slot // 8 for slot in range(len(slots)))
    assert (
        len(set(Counter(shard for shard, _, source in slots if source == "é").values()))
        > 2
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, rows):
    docs_df = documents(spark, rows[::-1], DOCUMENT_SCHEMA, partitions=1)
    assert collect_sorted_tuples(
        mix_sources(docs_df, repeating_weights, **OPTIONS).usage()
    ) == collect_sorted_tuples(mix.usage())
    assert collect_sorted_tuples(
        mix_sources(docs_df, repeating_weights, seed=1, **OPTIONS).usage()
    ) != collect_sorted_tuples(mix.usage())


@pytest.mark.parametrize("wordless", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, wordless):
    mix = mix_sources(documents(spark, wordless, DOCUMENT_SCHEMA), {None: 1})
    assert collect_sorted_tuples(mix.usage(), "taken") == [(0,)] * len(
        wordless
    ) and not collect_records(mix.blocks())
