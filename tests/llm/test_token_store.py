"""Tests that the token store round-trips the exact token IDs produced by the reference tokenizer."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boardtrail.llm.token_encoding import TextEncoder, resolve_tokenizer_path
from boardtrail.llm.token_store import TokenStore
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text
from tests.support import collect_records

TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'1é\u00a0\u2003\u3000\u0085\x1c\x7f。😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "A",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request, spark):
    tokenizer_path = resolve_tokenizer_path(request.param)
    return TextEncoder(spark, tokenizer_path, end_id=7), Tokenizer.from_file(
        tokenizer_path
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(11)
    texts = [
        *(generate_text(rng, 12) for _ in range(900)),
        *generate_edge_case_texts(rng),
    ]
    return [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts, 2**60)]


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "store"))
    docs_df = documents(spark, rows[::-1])
    store.write(
        docs_df,
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=0,
        shard_documents=200,
        dictionary_bytes=4096,
    )
    return store


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=600)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(token_bytes, encoder.id_type).tolist()
        for token_bytes in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_tokens_round_trip_in_doc_id_order(store, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    expected = []
    start = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "ids": np.array(token_ids, "<u4").tobytes(),
            }
        )
        start += len(token_ids)
    assert (
        sorted(collect_records(store.read()), key=lambda row: row["start"]) == expected
    )
    filtered_rows = sorted(
        collect_records(store.read("doc_id % 100 = 1")), key=lambda row: row["start"]
    )
    assert filtered_rows == [row for row in expected[3:] if row["doc_id"] % 100 == 1]
    assert store.index().select("file").distinct().count() > 1


def test_short_document_frame_requires_dictionary_and_compresses_better(store):
    root, (entry,) = Path(store.root), collect_records(
        store.index().filter(f"doc_id = {2**60 + 5}")
    )
    frame = (root / entry["file"]).read_bytes()[entry["offset"] :][: entry["length"]]
    dictionary = zstandard.ZstdCompressionDict((root / "dictionary.zstd").read_bytes())
    token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert len(token_bytes) == 2 * entry["n_tokens"] and len(frame) < len(
        zstandard.compress(token_bytes)
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frame)


def test_write_fails_if_store_exists(spark, store):
    with pytest.raises(FileExistsError):
        store.write(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), end_id=0
        )


@pytest.mark.parametrize("few", [[], [(1, None)]])
def test_minimal_store_round_trips_and_rejects_mismatched_dictionary(
    spark, tmp_path, few
):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, few), resolve_tokenizer_path(TOKENIZER_FILE), end_id=0)
    assert collect_records(store.read()) == [
        {"doc_id": 1, "start": 0, "ids": bytes(4)}
    ] * len(few)
    (tmp_path / "store/dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        store.read()
