"""Tests for template-based line deduplication, using synthetic pages and a sequential reference."""

import math
import re
from collections import Counter, defaultdict

from pulselake.llm import queries
from pulselake.llm.frames import read_documents
from pulselake.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_words,
    sorted_tuples,
    with_extra_columns,
    split_words,
)


def sequential_dedup(rows, config):
    def tokenize_and_mask(line):
        tokens = tuple(word.decode() for word in split_words(line))
        masked = tuple(
            "<*>" if re.search("[0-9@/]", token) else token for token in tokens
        )
        return masked if any(char.isalpha() for char in "".join(masked)) else tokens

    def get_position_keys(tokens):
        return [
            (len(tokens), tokens[: config.leading_tokens], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    lines = [
        (doc_id, line) for doc_id, text in rows for line in (text or "").split("\n")
    ]
    support = Counter(
        key for _, line in lines for key in get_position_keys(tokenize_and_mask(line))
    )

    def extract_template(line):
        tokens = tokenize_and_mask(line)
        counts = [
            support[key] if support[key] >= config.min_documents else 0
            for key in get_position_keys(tokens)
        ]
        min_constant_tokens = max(
            math.ceil(len(tokens) * config.similarity), config.leading_tokens + 2
        )
        baseline_support = [
            *sorted(counts, reverse=True)[min_constant_tokens - 1 :],
            0,
        ][0]
        return tuple(
            "<*>" if baseline_support >= max(2 * n, 1) else t
            for t, n in zip(tokens, counts)
        )

    doc_ids_by_template = defaultdict(set)
    for doc_id, line in lines:
        if tokenize_and_mask(line) and doc_id is not None:
            doc_ids_by_template[extract_template(line)].add(doc_id)

    def clean_text(text):
        retained_lines = (
            x
            for x in text.split("\n")
            if len(doc_ids_by_template[extract_template(x)]) < config.min_documents
        )
        return "\n".join(retained_lines)

    return [(doc_id, text and clean_text(text)) for doc_id, text in rows]


def make_pages(count):
    """Yield synthetic boilerplate pages whose second and fifth lines are unique content."""
    for i in range(count):
        name, town = generate_words(i, 2)
        yield i, "\n".join(
            [
                f"Posted by {name} in the {town} forum",
                " ".join(["Posted", "by", *generate_words(100 + i, 5)]),
                f" Page  {i}\tof 9, write to {name}@example.org\r",
                "",
                f"{i} {i * i}",
                "Accept cookies",
            ]
        )


def test_replaces_variable_fields_with_wildcards(spark):
    recurring_df = find_recurring_lines(make_documents_df(spark, make_pages(6)))
    summary_df = recurring_df.groupBy(
        "line_no", "template", "documents", "first_holder"
    ).count()
    assert sorted(summary_df.collect()) == [
        (0, "Posted by <*> in the <*> forum", 6, 0, 6),
        (2, "Page <*> of <*> write to <*>", 6, 0, 6),
        (5, "Accept cookies", 6, 0, 6),
    ]


def test_keep_first_preserves_lines_in_first_document(spark):
    result_df = drop_recurring_lines(
        make_documents_df(spark, make_pages(5)), keep_first=True
    ).orderBy("doc_id")
    assert [row.dropped for row in result_df.collect()] == [[]] + [[0, 2, 5]] * 4


def test_repeated_lines_and_duplicate_rows_count_once_per_document(spark):
    rows = [*make_pages(4), *make_pages(4), (9, "again\n" * 20)]
    result_df = drop_recurring_lines(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(rows)


def test_edge_case_and_long_texts_match_sequential_reference(spark):
    long_text = "\n".join(
        f"Accept cookies\n{word}" for word in generate_words(1, 30_000)
    )
    rows = [
        *make_pages(5),
        *enumerate([*EDGE_CASE_TEXTS, long_text, "Accept cookies"], 10),
    ]
    rows.append((None, "a\nAccept cookies"))
    result = drop_recurring_lines(make_documents_df(spark, rows)).collect()
    assert sorted_tuples(row[:2] for row in result) == sorted_tuples(
        sequential_dedup(rows, TemplateTreeConfig())
    )
    assert [
        row.n_lines for row in sorted(r for r in result if r.doc_id in (10, 11))
    ] == [0, 1]


def test_line_dedup_query_matches_sequential_reference(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    result_df = queries.line_dedup(spark, sample_dir).select("doc_id", "text")
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        sequential_dedup(rows, TemplateTreeConfig())
    )


def test_handles_column_name_collisions_and_empty_input(spark):
    df = with_extra_columns(
        make_documents_df(spark, make_pages(5)), "dropped", "line", "form", "text_key"
    )
    assert_extra_columns_preserved(drop_recurring_lines(df), "line", "form", "text_key")
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
