"""Tests for language identification."""

from random import Random

import pytest

from boardtrail.llm import queries
from boardtrail.llm.language_id import fit_language_identifier
from tests.llm.corpus import documents, generate_text
from tests.support import collect_records

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "aa": "ta ne ri so lu",
    "bb": "zów ćma krz dzi ści",
    "cc": "жи да но ку ле",
}


def predict_languages(spark, model, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    predictions = collect_records(
        docs_df.select("doc_id", model.predict("text").alias("guess")).orderBy("doc_id")
    )
    return [tuple(row["guess"].values()) for row in predictions]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    rows = [
        (n, generate_text(rng, 60, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(["aa", "bb", "bb", "cc"] * 20)
    ]
    # This word uses the syllables of "aa" but appears only in the training data for "bb".
    rows += [
        (None, "tanerisoluta", "bb"),
        (90, None, "dd"),
        (91, "", "dd"),
        (92, "qqq", None),
        rows[0],
    ]
    return fit_language_identifier(documents(spark, rows, DOCUMENT_SCHEMA))


def test_known_words_take_precedence_and_unseen_words_back_off_to_characters(
    spark, model
):
    texts = [
        "Tanerisoluta!",
        "tanerisolune",
        "ЖИДАНОКУЛЕЖИ",
        "qqóqq",
        "ta " * 50 + "жи " * 400_000,
    ]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        "bb",
        "aa",
        "cc",
        "bb",
        "cc",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(predict_languages(spark, model, [None, "", " 12 — 😀", "\u0301"])) == {
        ("und", 0.0)
    }


def test_unseen_characters_fall_back_to_most_frequent_language(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    assert predict_languages(spark, model, ["日本語"]) == [
        ("bb", pytest.approx(41 / 81))
    ]


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_identifier(
        documents(spark, [(1, "same", "y"), (2, "same", "x")], DOCUMENT_SCHEMA)
    )
    assert predict_languages(spark, model, ["same"]) == [("x", 0.5)]


def test_empty_tables(spark):
    model = fit_language_identifier(documents(spark, [], DOCUMENT_SCHEMA))
    assert (
        predict_languages(spark, model, ["word"]) == [("und", 0.0)]
        and predict_languages(spark, model, []) == []
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir)
    rows = collect_records(
        predictions_df.join(
            queries.read_table(spark, sample_dir, "documents"), "doc_id"
        ).filter("held_out")
    )
    assert len(rows) > 300 and sum(
        row["lang"] == row["lang_pred"] for row in rows
    ) >= 0.98 * len(rows)
