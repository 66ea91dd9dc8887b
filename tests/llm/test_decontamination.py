"""Tests for benchmark decontamination."""

from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from boardtrail.llm import latent, queries
from boardtrail.llm.decontamination import (
    LeakRule,
    max_shared_ngram_weight,
    weighted_common_subsequence,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text
from tests.support import collect_records, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string, answer string"


@pytest.fixture(scope="module")
def planted(spark):
    """Build a corpus and benchmark with known leaks.

    Documents 0 to 5 leak the item with the same ID, and the null-ID document leaks item 8. All others are clean.
    """
    rng = Random(3)
    items = [
        generate_text(rng, length).split()
        for length in [40, 16, 50, 40, 30, 300, 40, 40, 40, *[30] * 60]
    ]

    def paraphrase(item, period):
        return " ".join(
            "othér" if position % period == 1 else word
            for position, word in enumerate(item)
        )

    injected_passages = [
        " ".join(items[0]),
        ", ".join(items[1]).upper(),
        paraphrase(items[2], 4).replace("othér", "two othérs", 3),
        paraphrase(items[3], 2) + " so it is Forty-Two",
        generate_text(rng, 100_000) + " " + " ".join(items[4]),
        " ".join(items[5][100:170]),
        paraphrase(items[6], 2),
        " ".join(rng.sample(items[7], 40)),
    ]
    texts = [
        f"{generate_text(rng, 37)} {passage} {generate_text(rng, 20)}"
        for passage in injected_passages
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *generate_edge_case_texts(rng),
                "ta ne",
                *(generate_text(rng, 200) for _ in range(100)),
            ]
        )
    )
    benchmark_rows = [
        (n, " ".join(item), "forty two" if n in (3, 6) else None)
        for n, item in enumerate(items)
    ]
    benchmark_rows += [
        (100, None, None),
        (101, "", ""),
        (None, "ta ne", None),
        benchmark_rows[0],
    ]
    return documents(spark, [*rows, rows[0], (None, " ".join(items[8]))]), documents(
        spark, benchmark_rows, ITEMS_SCHEMA
    )


@pytest.mark.parametrize("options", [{}, {"rank": 48, "block_bytes": 8000}])
def test_detects_copies_and_paraphrases(planted, options):
    docs_df, benchmark_df = planted
    leaks_df = find_leaks(docs_df, benchmark_df, **options)
    assert set(collect_sorted_tuples(leaks_df, "doc_id", "item_id")) == {
        *((n, n) for n in range(6)),
        (None, 8),
    }
    flagged_rows = collect_records(flag_contaminated(docs_df, leaks_df))
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert (
        len(flagged_rows) == docs_df.count()
        and sum(row["contaminated"] for row in flagged_rows) == 8
    )
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(flagged_rows) - 8
    )


def test_detects_partial_quotes_but_ignores_boilerplate(spark):
    rng = Random(5)
    instruction = "read the following text with care and then choose the one answer that fits it best"
    items = [[f"w{rng.randrange(10**6)}" for _ in range(56)] for _ in range(3)]
    quotations = [items[0][:28], items[1][20:33], items[2][20:32]]
    texts = [" ".join(quotation) for quotation in quotations] + [instruction] * 60
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(rng, 40)} {text} {generate_text(rng, 40)}")
            for n, text in enumerate(texts)
        ],
    )
    benchmark_df = documents(
        spark,
        [(n, " ".join([instruction, *item]), None) for n, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    assert sorted(
        collect_sorted_tuples(
            find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "is_quoted"
        )
    ) == [(0, 0, True), (1, 1, True)]


@pytest.mark.parametrize("length", [8, 15])
def test_detects_item_present_in_a_third_of_documents(spark, length):
    rng = Random(6)

    # Each synthetic filler word is rare enough to have a higher IDF weight than the item's words.
    def generate_rare_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    item = generate_rare_words(length)
    texts = [
        generate_rare_words(30 + n % 32)
        + (generate_rare_words(length) if n % 3 else item)
        + generate_rare_words(40)
        for n in range(600)
    ]
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    leaks_df = find_leaks(
        docs_df,
        documents(
            spark,
            [(0, " ".join(item), None), (1, " ".join(generate_rare_words(40)), None)],
            ITEMS_SCHEMA,
        ),
    )
    assert sorted(collect_sorted_tuples(leaks_df, "doc_id", "item_id", "overlap")) == [
        (n, 0, 1.0) for n in range(0, 600, 3)
    ]
    assert sorted(
        collect_sorted_tuples(drop_contaminated(docs_df, leaks_df), "doc_id")
    ) == [(n,) for n in range(600) if n % 3]


def test_detects_copies_and_quotes_at_any_offset_regardless_of_cosine_similarity(spark):
    rng = Random(7)
    # Each synthetic item uses its length as its ID.
    items = {
        length: [f"w{length}x{n}" for n in range(length)]
        for length in [*range(5, 16), 32, 33, 100]
    }
    excerpts = [(length, item, length >= 6) for length, item in items.items()]
    excerpts += [
        (100, items[100][start : start + num_words], num_words == 13)
        for start in range(88)
        for num_words in (12, 13)
    ]
    cases = [
        (*excerpt, prefix_len, suffix_len)
        for excerpt in excerpts
        for prefix_len in (0, 15, 31, 70)
        for suffix_len in (0, 50)
    ]
    texts = [
        " ".join(
            [generate_text(rng, prefix_len), *tokens, generate_text(rng, suffix_len)]
        )
        for _, tokens, _, prefix_len, suffix_len in cases
    ]
    benchmark_rows = [
        (sign * length, " ".join(item), None)
        for length, item in items.items()
        for sign in (1, -1)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    no_cosine_rule = LeakRule(cosine=np.inf)
    leaks_df = find_leaks(
        docs_df, documents(spark, benchmark_rows, ITEMS_SCHEMA), no_cosine_rule
    )
    expected = [
        (n, sign * item_id)
        for n, (item_id, _, is_leak, *_) in enumerate(cases)
        if is_leak
        for sign in (-1, 1)
    ]
    assert sorted(collect_sorted_tuples(leaks_df, "doc_id", "item_id")) == expected


def test_empty_tables(planted):
    docs_df, benchmark_df = planted
    assert not collect_records(
        find_leaks(docs_df.limit(0), benchmark_df)
    ) and not collect_records(find_leaks(docs_df, benchmark_df.limit(0)))


def test_latent_space_approximates_exact_svd(spark):
    rng = Random(4)
    topics = [generate_text(rng, 25).split() for _ in range(6)]
    texts = [
        " ".join(rng.sample(topics[n % 6], 20)) + " " + generate_text(rng, 2)
        for n in range(200)
    ]
    docs_df = documents(spark, list(enumerate(texts))).withColumn("weight", lit(1.0))
    idf = latent.inverse_document_frequencies(*latent.document_frequencies(docs_df))
    terms = latent.Passages.of(pa.array(texts)).terms
    vocabulary = np.unique(terms)[:-1]
    space = latent.fit_latent_space(docs_df, idf, vocabulary, rank=6, seed=0)
    matrix = (
        (terms[:, :, None] == vocabulary).any(axis=1)
        * idf[vocabulary]
        / space.norms(terms)[:, None]
    )
    exact_energy = (np.linalg.svd(matrix, compute_uv=False)[:6] ** 2).sum()
    assert (
        0.97 * exact_energy <= (space.project(terms) ** 2).sum() <= 1.001 * exact_energy
    )


@given(st.lists(st.integers(1, 4), max_size=9), st.lists(st.integers(1, 4), max_size=9))
@settings(deadline=None)
def test_common_subsequence_matches_recursive_reference(item, region):
    @cache
    def compute_lcs_weight(i, j):
        if not i or not j:
            return 0
        return max(
            compute_lcs_weight(i - 1, j),
            compute_lcs_weight(i, j - 1),
            compute_lcs_weight(i - 1, j - 1)
            + item[i - 1] * (item[i - 1] == region[j - 1]),
        )

    assert weighted_common_subsequence(
        np.array(item), np.array(region), np.array(item)
    ) == compute_lcs_weight(len(item), len(region))


@given(
    st.lists(st.integers(1, 3), max_size=9),
    st.lists(st.integers(1, 3), max_size=9),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_shared_ngram_weight_matches_substring_search(item, region, ngram_size):
    ngrams = [
        item[start : start + ngram_size] for start in range(len(item) - ngram_size + 1)
    ]
    expected = max(
        (sum(ngram) for ngram in ngrams if bytes(ngram) in bytes(region)), default=0
    )
    assert (
        max_shared_ngram_weight(
            np.array(item), np.array(region), np.array(item), ngram_size
        )
        == expected
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def load_normalized_texts(table, id_column):
        rows = collect_sorted_tuples(
            queries.read_table(spark, sample_dir, table), id_column, "text"
        )
        return {
            row_id: "".join(filter(str.isalpha, text.lower())) for row_id, text in rows
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    expected_ids = {
        doc_id
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_records(queries.benchmark_contamination(spark, sample_dir))
        if row["n_items"]
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 2
    )
