"""Tests for each corpus pipeline stage, using sample documents with injected data quality issues."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from pulselake.llm.frames import read_documents
from pulselake.llm.steps import stored
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    sorted_tuples,
    with_extra_columns,
)

CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "dropped",
    "removed",
    "original",
    "kept",
    "length",
)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Return the input and each stage's output. IDs >= 5000 are synthetic, built from sample words."""
    sample_df = read_documents(spark, sample_dir).filter("doc_id < 300")
    english_words_df = sample_df.filter("lang = 'en'").select(
        F.explode(F.split("text", r"\s+")).alias("word")
    )
    vocab_df = english_words_df.filter(F.col("word").rlike("^[a-z]+$")).distinct()
    words = [
        row.word for row in vocab_df.orderBy(F.xxhash64("word")).limit(5000).collect()
    ]
    passages = [" ".join(words[start : start + 200]) for start in range(0, 5000, 200)]
    injected_texts = {
        5000: passages[0],
        5001: None,
        5002: "",
        5003: "Съешь же ещё этих мягких французских булок",
        **{5010 + i: f"{passages[1 + i]}\nSeen {i} times" for i in range(6)},
        **{5020 + i: passages[10] for i in range(8)},
        5030: passages[11],
        5031: passages[11] + " more",
        5040: passages[12],
        5041: f"{passages[13]} {' '.join(passages[12].split()[:60])}",
        5050: "\n".join([passages[14]] * 2000),
    }
    injected_docs = [*injected_texts.items(), (5000, passages[0]), (None, passages[15])]
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in injected_docs
    ]
    results = [
        with_extra_columns(
            sample_df.union(spark.createDataFrame(rows, sample_df.schema)),
            *CONFLICTING_COLUMNS,
        )
    ]
    for name, stage in STAGES:
        results.append(stored(stage(spark, results[-1], sample_dir), name))
    return results


def collect_injected_texts(documents_df):
    return sorted(
        documents_df.filter("doc_id >= 5000").select("doc_id", "text").collect()
    )


def get_stage_changes(outputs, stage_index):
    before, after = (
        dict(collect_injected_texts(df))
        for df in outputs[stage_index : stage_index + 2]
    )
    return {
        doc_id: after.get(doc_id, "gone")
        for doc_id in before
        if after.get(doc_id, "gone") != before[doc_id]
    }


def test_drops_rejected_documents(outputs):
    assert get_stage_changes(outputs, 0) == {5001: "gone", 5002: "gone", 5003: "gone"}


def test_keeps_recurring_lines_only_in_first_document(outputs):
    texts = dict(collect_injected_texts(outputs[1]))
    expected = {doc_id: texts[doc_id].split("\n")[0] for doc_id in range(5011, 5016)}
    assert get_stage_changes(outputs, 1) == expected | dict.fromkeys(
        range(5021, 5028), "gone"
    )


def test_keeps_one_row_per_near_duplicate_group(outputs):
    assert get_stage_changes(outputs, 2) == {5031: "gone"}
    assert [df.filter("doc_id = 5000").count() for df in outputs[2:4]] == [2, 1]


def test_removes_duplicate_passage_from_later_document(outputs):
    unique_words = dict(collect_injected_texts(outputs[3]))[5041].split()[:200]
    assert get_stage_changes(outputs, 3) == {5041: " ".join(unique_words) + " "}


def test_filter_stages_preserve_schema_and_keep_n_chars_consistent(outputs):
    for result_df in outputs[1:-1]:
        assert result_df.dtypes == outputs[0].dtypes
        assert result_df.filter(F.col("n_chars") != F.char_length("text")).isEmpty()
        assert_extra_columns_preserved(result_df, *CONFLICTING_COLUMNS)


def test_packs_all_remaining_documents(outputs):
    packed_df = outputs[-1].filter("piece = 0").select("doc_id")
    assert sorted_tuples(packed_df.collect()) == sorted_tuples(
        outputs[-2].select("doc_id").collect()
    )


@pytest.mark.parametrize(("name", "stage"), STAGES[1:])
def test_downstream_stages_pass_through_null_and_empty_texts(
    spark, sample_dir, name, stage
):
    result_df = stage(
        spark, make_documents_df(spark, [(1, None), (2, ""), (2, "")]), sample_dir
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 2, 2]


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    read_documents(spark, sample_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run(spark, str(tmp_path)).collect() == []
