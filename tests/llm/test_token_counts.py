"""Tests for the WordPiece counting automaton against a greedy longest-match tokenizer."""

import string
from random import Random

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from boardtrail.llm import queries
from boardtrail.llm.token_counts import WordPieceCounter
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text
from tests.support import collect_records, collect_sorted_tuples

SUBWORD_VOCABULARIES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=14)
PUNCTUATION_CHAR_CLASS = (
    rf"\p{{P}}{regex.escape(string.punctuation, special_only=False)}"
)


def tokenize_greedily(word, initial_vocab, continuation_vocab):
    pieces, start = [], 0
    while start < len(word):
        vocab = continuation_vocab if pieces else initial_vocab
        matches = [piece for piece in vocab if word.startswith(piece, start)]
        if not matches:
            return []
        pieces.append(max(matches, key=len))
        start += len(pieces[-1])
    return pieces


@given(
    SUBWORD_VOCABULARIES,
    SUBWORD_VOCABULARIES,
    st.lists(st.text("abé", min_size=1, max_size=9), max_size=12),
    st.sampled_from([1, 40]),
)
@settings(deadline=None, max_examples=300)
def test_piece_counts_match_greedy_tokenizer(
    initial_vocab, continuation_vocab, words, copies
):
    counts = WordPieceCounter(initial_vocab, continuation_vocab).piece_counts(
        pa.array(words * copies, pa.string())
    )
    assert (
        counts.tolist()
        == [
            len(tokenize_greedily(word, initial_vocab, continuation_vocab))
            for word in words
        ]
        * copies
    )


def test_document_token_counts_match_reference(spark):
    rng = Random(13)
    initial_vocab = {*"ta ne ri so lu ka mi dö pé tane tanerisolu a x ! — 1".split()}
    continuation_vocab = {*"ta ne ri so lu ka mi dö ve riso a aaa 2".split()}
    counter = WordPieceCounter.from_pieces(
        [*initial_vocab, *(f"##{piece}" for piece in continuation_vocab)]
    )
    rows = [
        *enumerate(
            [
                *generate_edge_case_texts(rng),
                "tanerisoka,ta—ne\u2003so",
                generate_text(rng, 50),
            ]
        ),
        (None, "ta"),
        (3, "x"),
    ]

    def compute_expected_counts(text):
        words = regex.findall(
            rf"[{PUNCTUATION_CHAR_CLASS}]|[^{PUNCTUATION_CHAR_CLASS}\p{{Z}}\t-\r]+",
            text or "",
        )
        piece_counts = [
            len(tokenize_greedily(word, initial_vocab, continuation_vocab))
            for word in words
        ]
        return (
            len(piece_counts),
            sum(max(count, 1) for count in piece_counts),
            piece_counts.count(0),
        )

    for input_rows in (rows, []):
        counts_df = documents(spark, input_rows).select(
            "doc_id", counter.count("text").alias("counts")
        )
        assert collect_sorted_tuples(counts_df, "doc_id", "counts.*") == sorted(
            ((doc_id, *compute_expected_counts(text)) for doc_id, text in input_rows),
            key=repr,
        )


def test_public_vocabulary_covers_sample_data(spark, sample_dir):
    counts = collect_records(queries.word_piece_counts(spark, sample_dir))
    assert len(counts) == 1000 and all(
        0 < row["n_words"] <= row["n_tokens"] for row in counts
    )
    assert sum(row["n_unknown"] for row in counts) < 0.001 * sum(
        row["n_words"] for row in counts
    )
