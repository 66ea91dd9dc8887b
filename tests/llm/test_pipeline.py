"""Tests for each stage of the corpus pipeline."""

from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from boardtrail.llm.token_store import TokenStore
from boardtrail.session import materialize, create_small_df
from tests.llm.corpus import documents, generate_edge_case_texts, generate_text, words
from tests.support import collect_records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_pipeline_stages(spark, docs_df, input_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert name == "token_output" or docs_df.columns == corpus_pipeline.COLUMNS
        results[name] = collect_records(docs_df)
    return results


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Build a synthetic corpus and write its label and benchmark tables.

    Documents 0 to 59 are clean and 60 to 89 are low quality. Documents 90 and 91 are an exact and a near
    duplicate of document 0, and 92 contains a benchmark item.
    """
    rng = Random(14)
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_item, texts = generate_text(rng, 30), [
        generate_text(rng, 200) for _ in range(60)
    ]
    texts += [generate_text(rng, 200).replace(" ", "%%% ") for _ in range(30)]
    texts += [
        texts[0],
        f"{texts[0]} ta",
        f"{generate_text(rng, 170)} {benchmark_item}",
        *generate_edge_case_texts(rng),
    ]
    rows = [
        (n, text, None, ["web", "books", None][n % 3], None)
        for n, text in enumerate(texts)
    ]
    labels_df = create_small_df(
        spark, [(n, int(n < 60)) for n in range(30, 80)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    create_small_df(
        spark, [(0, benchmark_item)], "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return (
        documents(
            spark,
            [*rows, rows[5], (None, generate_text(rng, 200), "en", "web", 1)],
            DOCUMENT_SCHEMA,
        ),
        input_dir,
    )


def test_each_stage_produces_expected_output(spark, planted):
    results = run_pipeline_stages(spark, *planted)
    ids_by_stage = {
        name: sorted(row["doc_id"] for row in rows if row["doc_id"] in range(93))
        for name, rows in results.items()
    }
    assert ids_by_stage["quality_classifier"] == sorted([*range(60), 5, 90, 91, 92])
    assert ids_by_stage["jaccard_join"] == [*range(60), 92]
    assert ids_by_stage["decontamination"] == list(range(60))
    assert (
        set(ids_by_stage["source_mixing"]) <= set(range(60))
        and ids_by_stage["source_mixing"] != ids_by_stage["decontamination"]
    )
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"]

    word_counts = [
        sum(len(words(row["text"])) for row in results[name])
        for name in ("decontamination", "source_mixing")
    ]
    assert max(word_counts) - min(word_counts) <= 1
    stored_rows = sorted(results["token_output"], key=lambda row: row["start"])
    assert [row["start"] for row in stored_rows] == [
        0,
        *(row["start"] + row["n_tokens"] for row in stored_rows[:-1]),
    ]


def test_rejects_existing_destination_before_reading_tables(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path / "no tables"), str(tmp_path))


def test_writes_token_store_to_destination(spark, tmp_path):
    docs_df = documents(spark, [(7, "a few words", "en", "web", 11)], DOCUMENT_SCHEMA)
    destination = str(tmp_path / "tokens")
    [digest] = collect_records(
        corpus_pipeline.encode(spark, docs_df, str(tmp_path), destination)
    )
    [stored_row] = collect_records(TokenStore(spark, destination).read())
    assert (stored_row["doc_id"], crc32(stored_row["ids"])) == (7, digest["ids_crc32"])


def test_empty_corpus(spark, planted):
    docs_df, input_dir = planted
    docs_df.limit(0).write.parquet(f"{input_dir}/documents.parquet")
    assert not collect_records(corpus_pipeline.run(spark, input_dir))
