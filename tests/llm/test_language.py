"""Tests for language identification: held-out accuracy, calibration and rejection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake.llm import queries
from pulselake.llm.frames import read_documents
from pulselake.llm.language import identify_languages, train_language_model
from pulselake.llm.language_model import TrainingConfig, subword_buckets
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return read_documents(spark, sample_dir)


@pytest.fixture(scope="module")
def model(documents):
    return train_language_model(documents.where("doc_id % 2 = 0"))


def test_subwords_are_case_insensitive_ngrams_of_up_to_four_characters():
    buckets, offsets = subword_buckets([b"a", "été".encode(), "Été".encode()], 1 << 18)
    assert np.diff(offsets).tolist() == [4, 12, 12]
    assert buckets[4:16].tolist() == buckets[16:].tolist()


def test_language_id_query_is_accurate_on_held_out_documents(
    spark, sample_dir, documents
):
    predictions = (
        queries.language_id(spark, sample_dir).join(documents, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == documents.count()
    assert len(held_out) == pytest.approx(len(predictions) / 3, rel=0.15)
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert held_out.rejected.mean() <= 0.01


def test_scores_are_calibrated_on_single_words(documents, model):
    held_out_df = documents.where("doc_id % 2 = 1")
    words_df = held_out_df.withColumn(
        "text", F.explode(F.slice(F.split("text", " "), 20, 20))
    )
    predictions = (
        identify_languages(words_df, model).where("lang_pred != 'und'").toPandas()
    )
    predictions["right"] = predictions.lang_pred == predictions.lang
    assert predictions.score.mean() == pytest.approx(predictions.right.mean(), abs=0.04)
    assert (
        predictions[predictions.rejected].right.mean()
        < 0.7
        < predictions[~predictions.rejected].right.mean()
    )


def test_rejects_texts_without_letters_and_unknown_scripts(spark, documents, model):
    german_text = documents.where("lang = 'de' AND n_chars > 3000").first().text
    no_letters = [None, "", " \n", "123 ?! ٣ 🙂"]
    unknown_scripts = [
        "Съешь же ещё этих мягких французских булок",
        "これは日本語で書かれた短い文章です",
    ]
    rows = [
        *enumerate([*no_letters, *unknown_scripts, german_text * 1000]),
        (7, german_text),
        (7, german_text),
    ]
    predictions = (
        identify_languages(make_documents_df(spark, rows), model)
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0, True)] * 4
    assert all(
        row.rejected and row.lang_pred in model.languages for row in predictions[4:6]
    )
    assert [(row.lang_pred, row.rejected) for row in predictions[6:]] == [
        ("de", False)
    ] * 3


def test_small_training_sample_covers_all_languages_regardless_of_partitioning(
    documents,
):
    config = TrainingConfig(max_documents=40, min_updates=200)
    first_model, second_model = (
        train_language_model(documents.repartition(n), config) for n in (1, 7)
    )
    assert first_model.languages == ("de", "en", "es", "fr")
    assert np.array_equal(first_model.table, second_model.table)


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], "und"),
        ([("abc", None), (None, "en"), ("42", "en")], "und"),
        ([("abc", "xx")], "xx"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, labelled, expected):
    trained_model = train_language_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    row = identify_languages(
        make_documents_df(spark, [(None, "abc")]), trained_model
    ).first()
    assert (row.lang_pred, row.rejected) == (expected, False)


def test_handles_column_name_collisions_and_empty_input(spark, model):
    df = with_extra_columns(
        make_documents_df(spark, [(1, "der und die")]), "score", "lang"
    )
    assert_extra_columns_preserved(identify_languages(df, model), "lang")
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
