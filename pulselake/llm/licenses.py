"""Detect licence text in documents, tolerating changed names, years or clauses.

Each text makes a single pass through a suffix automaton built from all templates. Sufficiently long
matches are chained into spans in template order. The scan runs row by row, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.llm.batches import map_texts
from pulselake.llm.frames import text_or_empty, with_struct_fields
from pulselake.llm.license_texts import DEFAULT_TEMPLATES, Template
from pulselake.llm.suffix_automaton import SuffixAutomaton
from pulselake.llm.words import LETTERS_AND_DIGITS, split_words

_RESULT_SCHEMA = """n_words long, licenses array<struct<
    template: string, label: string, start: long, end: long,
    template_start: long, template_end: long, coverage: double>>"""
_SPAN_TYPE = pa.struct(
    {"template": pa.string(), "label": pa.string()}
    | dict.fromkeys(["start", "end", "template_start", "template_end"], pa.int64())
    | {"coverage": pa.float64()}
)


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for accepting, chaining and reporting matches.

    A match must have at least `min_match` words or cover a whole template. Matches are chained
    across gaps of up to `max_gap` words in both the text and the template. A chain must cover at
    least a `min_coverage` fraction of its template's words.
    """

    min_match: int = 5
    max_gap: int = 20
    min_coverage: float = 0.5


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    config: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Add `n_words` and `licenses`, the spans of `text` that match a template, in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each span
    has a `template` and `label`, word offsets `start` and `end` in the text (zero-based, end
    exclusive), the corresponding template offsets, and the matched fraction of the template as
    `coverage`. Spans of different templates may overlap, and spans with the same start follow
    template order. A null or empty text has no words and no spans.

    Every row is scanned in full, including duplicates. Existing columns with the two output names
    are overwritten. Empty input produces empty output.
    """
    scanner = _Scanner(templates, config)
    return with_struct_fields(
        documents, map_texts(text_or_empty(), scanner.scan, _RESULT_SCHEMA)
    )


class _Span(NamedTuple):
    """A single match or a chain of matches, with `matched` words in total."""

    template: int
    start: int
    end: int
    template_start: int
    template_end: int
    matched: int


class _Scanner:
    def __init__(self, templates: Sequence[Template], config: ChainingConfig) -> None:
        words = split_words(
            pa.array([t.text for t in templates], pa.string()), LETTERS_AND_DIGITS
        )
        if not templates or not words.counts.all():
            raise ValueError("a scan needs templates, and each template needs a word")
        self._templates = templates
        self._chaining = config
        self._sizes = words.counts.tolist()
        self._tokens = {
            word: token_id for token_id, word in enumerate(words.vocabulary)
        }
        self._automaton = SuffixAutomaton(
            [codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])]
        )
        self._needed = [min(config.min_match, size) for size in self._sizes]
        self._occurrences = [
            [
                (*location, size)
                for location, size in state_occurrences.items()
                if size >= self._needed[location[0]]
            ]
            for state_occurrences in self._automaton.occurrences()
        ]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, LETTERS_AND_DIGITS)
        tokens = np.array(
            [self._tokens.get(word, -1) for word in words.vocabulary], int
        )
        spans = [
            self._report(doc_tokens)
            for doc_tokens in np.split(tokens[words.codes], words.bounds[1:-1])
        ]
        columns = [pa.array(words.counts), pa.array(spans, pa.list_(_SPAN_TYPE))]
        return pa.StructArray.from_arrays(columns, ["n_words", "licenses"])

    def _report(self, tokens: np.ndarray) -> list[tuple]:
        spans = []
        for template_id, matches in groupby(
            self._matches(tokens), lambda match: match.template
        ):
            name, label, _ = self._templates[template_id]
            for _, *offsets, n_matched in self._chains(
                matches, self._sizes[template_id]
            ):
                spans.append(
                    (name, label, *offsets, n_matched / self._sizes[template_id])
                )
        return sorted(spans, key=lambda span: span[2])

    def _matches(self, tokens: np.ndarray) -> list[_Span]:
        """Return all maximal matches that meet the minimum length, sorted by template and start."""
        # One out-of-vocabulary token resets the automaton, so skip the rest of each such run.
        scan_mask = tokens >= 0
        scan_mask[1:] |= tokens[:-1] >= 0
        statistics = self._automaton.matching_statistics(tokens[scan_mask].tolist())
        ends = (np.flatnonzero(scan_mask) + 1).tolist()
        longest_matches = {}
        for end, (state, length) in zip(ends, statistics, strict=True):
            for template_id, template_end, suffix_length in self._occurrences[state]:
                size = min(length, suffix_length)
                if size >= self._needed[template_id]:
                    longest_matches[template_id, end - size, template_end - size] = size
        return [
            _Span(
                template_id,
                start,
                start + size,
                template_start,
                template_start + size,
                size,
            )
            for (template_id, start, template_start), size in sorted(
                longest_matches.items()
            )
        ]

    def _chains(self, matches: Iterator[_Span], template_size: int) -> list[_Span]:
        """Return the best chain for each start offset, if it meets the minimum coverage."""
        max_gap = self._chaining.max_gap
        best_by_start: dict[int, _Span] = {}
        active_chains: list[_Span] = []
        for match in matches:
            active_chains = [
                chain for chain in active_chains if match.start - chain.end <= max_gap
            ]
            extended = (
                _extend_chain(chain, match)
                for chain in active_chains
                if _can_extend_chain(chain, match, max_gap)
            )
            chain = max([match, *extended], key=lambda candidate: candidate.matched)
            active_chains.append(chain)
            if chain.matched >= best_by_start.get(chain.start, chain).matched:
                best_by_start[chain.start] = chain
        return [
            c
            for c in best_by_start.values()
            if c.matched >= self._chaining.min_coverage * template_size
        ]


def _can_extend_chain(chain: _Span, match: _Span, max_gap: int) -> bool:
    ends_after_chain = match.end > chain.end and match.template_end > chain.template_end
    return ends_after_chain and match.template_start - chain.template_end <= max_gap


def _extend_chain(chain: _Span, match: _Span) -> _Span:
    """Return the chain extended by `match`, counting overlapping words once."""
    n_added = min(
        match.matched, match.end - chain.end, match.template_end - chain.template_end
    )
    return chain._replace(
        end=match.end, template_end=match.template_end, matched=chain.matched + n_added
    )
