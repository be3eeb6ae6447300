"""Tests for the suffix automaton (checked against brute-force search) and license scan spans."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulselake.llm import queries
from pulselake.llm.frames import read_documents
from pulselake.llm.license_texts import KEY_PHRASES, NOTICES, Template
from pulselake.llm.licenses import scan_licenses
from pulselake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_words,
    sorted_tuples,
    with_extra_columns,
)


@given(st.lists(st.text("abc", min_size=1), min_size=1, max_size=4), st.text("abcd"))
def test_matching_statistics_and_occurrences_match_brute_force(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    occurrences = automaton.occurrences()
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        expected = {
            (sequence_id, stop): size
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
            for size in range(1, stop + 1)
            if text[:end].endswith(sequence[stop - size : stop])
        }
        assert length == max(expected.values(), default=0)
        assert {
            pos: min(length, size) for pos, size in occurrences[state].items()
        } == expected


def test_chains_matches_only_across_small_gaps_and_in_template_order(spark):
    words = generate_words(1, 40)
    filler = generate_words(2, 100)
    cases = {
        "whole": filler[:3] + words,
        "one word changed": [*words[:10], "other", *words[11:]],
        "a clause added": words[:15] + filler[:20] + words[15:],
        "too far apart": words[:15] + filler[:21] + words[15:30],
        "out of order": words[25:] + words[:15],
        "in crumbs": [
            word for i in range(0, 40, 4) for word in [*words[i : i + 4], "and"]
        ],
        "twice": words + words,
    }
    df = make_documents_df(spark, enumerate(map(" ".join, cases.values())))
    result = scan_licenses(df, [Template("terms", "own", " ".join(words))]).collect()
    spans = [
        [(s.start, s.end, s.coverage) for s in row.licenses] for row in sorted(result)
    ]
    assert dict(zip(cases, spans, strict=True)) == {
        "whole": [(3, 43, 1.0)],
        "one word changed": [(0, 40, 39 / 40)],
        "a clause added": [(0, 60, 1.0)],
        "too far apart": [],
        "out of order": [],
        "in crumbs": [],
        "twice": [(0, 40, 1.0), (40, 80, 1.0)],
    }


def test_notice_in_code_comment_matches_only_its_own_label(spark):
    df = make_documents_df(
        spark, enumerate("/* " + t.text.upper().replace("\n", "\n *") for t in NOTICES)
    )
    for row in scan_licenses(df).collect():
        assert {span.label for span in row.licenses} == {NOTICES[row.doc_id].label}
        assert (NOTICES[row.doc_id].name, 1.0) in {
            (s.template, s.coverage) for s in row.licenses
        }


def test_license_scan_query_finds_all_key_phrases(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by cc cc by by; ccby, cc by, cc\nBY",
        "all rights all rights reserved general public license",
        "ends in cc",
        "by the next text",
        " ".join([*generate_words(3, 500_000), "All rights reserved."]),
        *(row.text for row in read_documents(spark, sample_dir).collect()),
    ]
    rows = [*enumerate(texts), (None, "cc by"), (None, "cc by")]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        phrases = {phrase.label: phrase.text.encode().split() for phrase in KEY_PHRASES}
        hits = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        }
        hit_bounds = min(hits, default=None), max(hits, default=None)
        return (
            doc_id,
            len(words),
            len(hits),
            *hit_bounds,
            ",".join(sorted(set(hits.values()))),
        )

    result = queries.license_scan(spark, str(tmp_path)).collect()
    assert sorted_tuples(row[:6] for row in result) == sorted_tuples(
        build_expected_row(*row) for row in rows
    )
    assert {row.labels for row in result} >= {
        "",
        "mit",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl",
    }
    assert all(row.score == bool(row.labels) for row in result)


def test_handles_column_name_collisions_empty_input_and_empty_templates(spark):
    scanned_df = scan_licenses(
        with_extra_columns(make_documents_df(spark, [(1, "cc by")]), "n_words", "label")
    )
    assert_extra_columns_preserved(scanned_df, "label")
    assert scanned_df.first().n_words == 2
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Template("blank", "none", "...")])
