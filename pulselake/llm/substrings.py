"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash and an anchor (minimizer), the smallest hash of
the short n-grams it contains. Identical windows share an anchor, as do most adjacent windows, so
hashes are shuffled in runs of about twenty at just over eight bytes each. Duplicates are detected
from coarse to fine: windows whose anchor occurs in only one document are kept, runs that appear in
full in an earlier document are duplicates, and the remaining windows are checked individually.

Each check uses a partial aggregation that is materialized before being joined back. A passage
shared by a third of the corpus therefore costs one row per task, and AQE splits the skewed join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.arrays import list_array, concat_ranges
from pulselake.llm.batches import split_text_batches, slice_texts
from pulselake.llm.frames import (
    text_key,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from pulselake.llm.steps import in_steps, stored
from pulselake.llm.words import PRESERVE_CASE, RollingHash, split_words

WINDOW_WORDS = 50

_ANCHOR_WORDS = 8
_RUN_SCHEMA = "doc_id long, text_key long, start long, anchor long, hashes array<long>"
_IN_WORD = bytes(not bytes([b]).isspace() for b in range(256))


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the `repeated_passages` from `text` and add `removed`, `n_words` and `n_removed`.

    `n_words` is the word count before removal. Each passage is removed with its trailing
    whitespace, and the remaining text is preserved byte for byte. A null text stays null and has
    no words. Long texts are processed in full, and duplicate rows get identical results. Existing
    columns with the three new names are overwritten. Empty input gives an empty result.
    """
    annotated = join_findings(
        documents, repeated_passages(documents, window), "removed"
    )
    remove_udf = F.arrow_udf(
        _remove_passages, "text string, n_words long, n_removed long"
    )
    return with_struct_fields(annotated, remove_udf("text", "removed"))


@in_steps
def repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the merged word intervals to drop, as `removed`, per affected `doc_id` and `text_key`.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window
    that also appears in a document with a smaller `doc_id`. Intervals are zero-based and half-open:
    [`start`, `end`). Rows with the same id are not deduplicated against each other, and rows with a
    null id are ignored. Two windows are considered equal if both of their 64-bit hashes match.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        text_or_empty().alias("text"),
    )
    runs = texts.mapInArrow(partial(_hash_runs, window=window), _RUN_SCHEMA)
    shared_anchors = stored(
        _find_first_occurrences(runs, "anchor").select("anchor"), "shared-anchors"
    )
    # Shared anchors grow with the corpus, so use a shuffle hash join and never broadcast them.
    candidate_runs = runs.join(
        shared_anchors.hint("shuffle_hash"), "anchor", "left_semi"
    )
    candidate_runs = stored(
        candidate_runs.withColumn("run", F.xxhash64("hashes")), "contested-runs"
    )
    flagged_runs = stored(_with_is_repeat(candidate_runs, "run"), "judged-runs")

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode("hashes").alias("step", "hash")).select(
            "doc_id",
            "text_key",
            "anchor",
            "hash",
            (F.col("start") + F.col("step")).alias("start"),
        )

    window_matches = _with_is_repeat(
        explode_windows(flagged_runs.filter("NOT is_repeat")), "hash"
    ).filter("is_repeat")
    duplicates = explode_windows(flagged_runs.filter("is_repeat")).unionByName(
        window_matches.drop("is_repeat")
    )
    return _merge_windows(duplicates, window)


def _with_is_repeat(df: DataFrame, key: str) -> DataFrame:
    """Add `is_repeat`, which is true if a document with a smaller id has the same anchor and key."""
    first_occurrences = stored(
        _find_first_occurrences(df, "anchor", key), f"{key}-holders"
    )
    is_repeat = (F.col("doc_id") > F.col("first_holder")).eqNullSafe(True)
    joined = df.join(first_occurrences, ["anchor", key], "left")
    return joined.withColumn("is_repeat", is_repeat).drop("first_holder")


def _find_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in multiple documents, each with its smallest `doc_id`."""
    id_bounds = F.min("doc_id").alias("first_holder"), F.max("doc_id").alias(
        "last_holder"
    )
    return (
        df.groupBy(*keys)
        .agg(*id_bounds)
        .filter("first_holder < last_holder")
        .drop("last_holder")
    )


def _merge_windows(windows: DataFrame, window: int) -> DataFrame:
    # Windows starting in the same block of `window` words overlap, so the first and last cover all.
    block_spans = windows.groupBy(
        "doc_id", "text_key", F.expr(f"start div {window}")
    ).agg(F.min("start").alias("start"), (F.max("start") + window).alias("end"))
    sorted_spans = block_spans.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return sorted_spans.select(
        "doc_id", "text_key", _merge_intervals(F.col("spans")).alias("removed")
    )


def _merge_intervals(spans: Column) -> Column:
    """Merge adjacent or overlapping intervals. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _hash_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash every window, emitting one row per run of consecutive windows with the same anchor."""
    ngram_size = min(_ANCHOR_WORDS, window)
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], PRESERVE_CASE)
        counts = np.maximum(words.counts - window + 1, 0)
        if not counts.any():
            continue
        starts = concat_ranges(words.bounds[:-1], counts)
        rows = np.repeat(np.arange(len(batch)), counts)
        rolling_hash = RollingHash(words)
        ngram_hashes = rolling_hash.of(
            np.arange(len(words.codes) - ngram_size + 1), ngram_size
        )
        anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts].view(
            np.int64
        )
        run_starts = np.flatnonzero(
            np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(rows) > 0)]
        )
        hashes = rolling_hash.of(starts, window).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[run_starts]),
                "text_key": batch["text_key"].take(rows[run_starts]),
                "start": starts[run_starts] - words.bounds[rows[run_starts]],
                "anchor": anchors[run_starts],
                "hashes": list_array(np.r_[run_starts, len(hashes)], hashes),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _remove_passages(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in slice_texts(texts.fill_null("")):
            results = map(
                _remove_spans,
                texts[chunk].cast(pa.binary()).to_pylist(),
                spans[chunk].to_pylist(),
            )
            cleaned_texts, n_words, n_removed = zip(*results, strict=True)
            columns = [
                pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                n_words,
                n_removed,
            ]
            yield pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]]
) -> tuple[bytes | None, int, int]:
    if not text:
        return text, 0, 0
    in_word = np.frombuffer(b"\0" + text.translate(_IN_WORD), bool)
    starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    bounds = [
        0,
        *(starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        cleaned_text,
        len(starts) - 1,
        sum(span["end"] - span["start"] for span in spans),
    )
