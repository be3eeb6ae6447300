"""A smoothed n-gram model represented as a weighted automaton with failure (backoff) arcs.

Each state is a context. Each arc consumes a token seen after that context in training, with weight

    P(token | context) = (count(context token) + prior * P(token | shorter context))
                         / (count(context) + prior).

Any other token follows the failure arc to the shorter context, with weight
`prior / (count(context) + prior)`, so each state's probabilities sum to one. The empty context uses
add-one smoothing and treats all out-of-vocabulary words as a single token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pulselake.llm.arrays import factorize_keys, mix64

# Token codes that mark the start and end of each text.
START, END = 0, 1

_LANE_TOKENS = 256
_ROOT = 0


@dataclass(frozen=True)
class Smoothing:
    """Maximum n-gram order and parameters of the context prior, `strength * count ** growth`.

    The prior grows with the count because new continuations keep appearing (Heaps' law).
    """

    order: int = 3
    strength: float = 4.0
    growth: float = 0.8


@dataclass(frozen=True)
class TokenStream:
    """Concatenated texts, each delimited by START and END, encoded as indices into `hashes`."""

    hashes: np.ndarray
    codes: np.ndarray

    def ngram_keys(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and keys of the n-grams within each text, for n = 1..`order`."""
        token_hashes = self.hashes[self.codes]
        keys = token_hashes
        is_valid = np.ones(len(token_hashes), bool)
        for n in range(order):
            if n:
                keys = mix64(np.roll(keys, 1)) + token_hashes
                is_valid = np.roll(is_valid, 1) & (self.codes != START)
            yield np.flatnonzero(is_valid), keys[is_valid]


class BackoffAutomaton:
    """The subset of the corpus-wide automaton that is reachable from one token stream.

    `counts[n - 1]` holds the training counts of the stream's distinct n-grams, sorted by key.
    `root_total` is the training token count plus the vocabulary size plus one.
    """

    def __init__(
        self,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        root_total: int,
        smoothing: Smoothing,
    ) -> None:
        self._order = smoothing.order
        self._alphabet = len(stream.hashes)
        # Each n-gram is a node. Nodes are numbered in level order, starting after the root.
        node_counts = np.concatenate([[0], *counts])
        priors = smoothing.strength * np.maximum(node_counts, 1) ** smoothing.growth
        probs = np.ones(len(node_counts))
        context, backoff, token = np.zeros((3, len(node_counts)), np.int32)
        node_ending_at = np.full(len(stream.codes), _ROOT, np.int32)
        offset = 1
        for level, (ends, keys) in enumerate(stream.ngram_keys(smoothing.order)):
            nodes = offset + factorize_keys(keys)[1]
            span = slice(offset, offset + len(counts[level]))
            context[nodes], backoff[nodes] = (
                node_ending_at[ends - 1],
                node_ending_at[ends],
            )
            token[nodes], node_ending_at[ends], offset = (
                stream.codes[ends],
                nodes,
                span.stop,
            )
            if level:
                prior = priors[context[span]]
                total = node_counts[context[span]]
                probs[span] = (node_counts[span] + prior * probs[backoff[span]]) / (
                    total + prior
                )
            else:
                probs[span] = (node_counts[span] + 1) / root_total
                self.token_counts = node_counts[nodes]

        arcs = np.flatnonzero((node_counts > 0) | (context == _ROOT))[1:]
        is_state = (arcs < span.start) & (node_counts[arcs] > 0)
        self._arcs = pd.Index(self._arc_keys(context[arcs], token[arcs]))
        self._targets = np.where(is_state, arcs, backoff[arcs])
        self._weights = np.log10(probs[arcs])
        self._failures = backoff
        self._failure_weights = np.log10(priors / (node_counts + priors))

    def traverse(self, codes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its left context.

        A state depends only on the last `order - 1` tokens, so the stream is split into lanes that
        advance in lockstep. Each lane warms up on that many preceding tokens, which reproduces the
        states of a sequential pass. START resets any state to the start-of-text state.
        """
        warmup = self._order - 1
        num_lanes = -(-len(codes) // _LANE_TOKENS)
        padded = np.full(warmup + num_lanes * _LANE_TOKENS, START)
        padded[warmup : warmup + len(codes)] = codes
        states = np.full(num_lanes, _ROOT)
        step_weights = [
            self._advance(states, padded[step::_LANE_TOKENS][:num_lanes])
            for step in range(warmup + _LANE_TOKENS)
        ]
        return np.stack(step_weights[warmup:], axis=1).ravel()[: len(codes)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one token, backing off as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            arcs = self._arcs.get_indexer(self._arc_keys(current, tokens[pending]))
            no_arc = arcs < 0
            weights[pending] += np.where(
                no_arc, self._failure_weights[current], self._weights[arcs]
            )
            states[pending] = np.where(
                no_arc, self._failures[current], self._targets[arcs]
            )
            pending = pending[no_arc]
        return weights

    def _arc_keys(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._alphabet + tokens
