"""Language classifier: a linear softmax layer over mean-pooled, hashed subword embeddings."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from pulselake.llm.arrays import lengths_to_bounds, concat_ranges, mix64, segment_sums
from pulselake.llm.words import LETTERS, Words, split_words

_MAX_SUBWORD_LENGTH = 4
_ROW_BATCH_SIZE = 1 << 17
_CALIBRATION_EXAMPLES = 2000
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, model size and training hyperparameters.

    The sample has at most `max_documents` distinct texts, roughly balanced across languages, with
    at most `words_per_document` evenly spaced words from each. Rejection thresholds are tuned to
    reject at most a `false_rejections` fraction of the correctly classified holdout examples.
    """

    max_documents: int = 4000
    words_per_document: int = 128
    buckets: int = 1 << 18
    dimensions: int = 16
    epochs: int = 8
    min_updates: int = 4000
    learning_rate: float = 0.5
    false_rejections: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier whose size depends on buckets, dimensions and languages, not the corpus.

    Each row of `table` holds a bucket's embedding followed by a flag that is 1 if the bucket was
    seen in training. Logits are scaled by `sharpness * n / (n + half_evidence)` for `n` subwords,
    which lowers confidence on short texts.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def classify(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language index, its probability and a rejection flag."""
        logits, subword_counts, seen_ratios = self.evidence(words)
        probs = _calibrated_probabilities(
            logits, subword_counts, self.sharpness, self.half_evidence
        )
        scores = probs.max(axis=1)
        is_rejected = (scores < self.min_score) | (seen_ratios < self.min_familiarity)
        return probs.argmax(axis=1), scores, is_rejected

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and fraction of subwords seen in training."""
        bucket_ids, bounds = subword_buckets(words.vocabulary, len(self.table))
        sums = _row_sums(
            _row_sums(self.table, bucket_ids, bounds), words.codes, words.bounds
        )
        subword_counts = segment_sums(np.diff(bounds)[words.codes], words.bounds)
        means = sums / np.maximum(subword_counts, 1)[:, None]
        return means[:, :-1] @ self.weights, subword_counts, means[:, -1]


def subword_buckets(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character 1- to 4-grams into buckets, including word boundary markers."""
    padded = b"".join(b" %b " % word for word in words).decode(errors="replace").lower()
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    is_boundary = code_points == ord(" ")
    word_bounds = np.append(np.flatnonzero(is_boundary)[::2], len(code_points))
    chars_left = np.repeat(word_bounds[1:], np.diff(word_bounds)) - np.arange(
        len(code_points)
    )
    is_valid = chars_left[:, None] > np.arange(_MAX_SUBWORD_LENGTH)
    is_valid[:, 0] = ~is_boundary

    bucket_ids = np.empty(is_valid.shape, np.int32)
    hashes = np.zeros(len(code_points), np.uint64)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = mix64(hashes + np.roll(code_points, -offset))
        bucket_ids[:, offset] = (hashes >> 32) * np.uint64(buckets) >> 32
    return (
        bucket_ids[is_valid],
        lengths_to_bounds(np.minimum(chars_left, _MAX_SUBWORD_LENGTH) - is_boundary)[
            word_bounds
        ],
    )


def fit_model(
    texts: list[str], labels: list[str], config: TrainingConfig
) -> LanguageModel:
    """Train on 80% of each language's texts and calibrate on the remaining holdout set."""
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    words = split_words(pa.array(texts, pa.string()), LETTERS)
    is_holdout = np.zeros(len(texts), bool)
    for class_id in range(len(languages)):
        class_rows = np.flatnonzero(class_ids == class_id)
        is_holdout[class_rows[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]] = True

    rng = np.random.default_rng(config.seed)
    n_updates = max(config.min_updates, config.epochs * len(texts)) if texts else 0
    text_indices = rng.choice(np.flatnonzero(~is_holdout), n_updates)
    table, weights = _run_sgd(
        _sample_bags(words, text_indices, rng), class_ids[text_indices], config
    )
    model = LanguageModel(tuple(languages), table, weights)
    if not is_holdout.any():
        return model
    text_indices = rng.choice(np.flatnonzero(is_holdout), _CALIBRATION_EXAMPLES)
    return _calibrate(
        model, _sample_bags(words, text_indices, rng), class_ids[text_indices], config
    )


def _sample_bags(
    words: Words, text_indices: np.ndarray, rng: np.random.Generator
) -> Words:
    """Sample a bag of 1 to 32 words from each selected text. Small bags simulate short texts."""
    bag_sizes = 1 << rng.integers(0, 6, len(text_indices))
    source_indices = np.repeat(text_indices, bag_sizes)
    word_indices = rng.integers(
        words.bounds[source_indices], words.bounds[source_indices + 1]
    )
    return Words(
        words.vocabulary, words.codes[word_indices], lengths_to_bounds(bag_sizes)
    )


def _run_sgd(
    bags: Words, class_ids: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with SGD, one bag per update, with linear learning rate decay."""
    bucket_ids, bounds = subword_buckets(bags.vocabulary, config.buckets)
    subword_counts = np.diff(bounds)
    table = np.zeros((config.buckets, config.dimensions + 1), np.float32)
    embeddings, is_seen = table[:, :-1], table[:, -1]
    shape = config.dimensions, class_ids.max(initial=-1) + 1
    weights = np.random.default_rng(config.seed).normal(size=shape)

    learning_rates = np.linspace(
        config.learning_rate, 0, len(class_ids), endpoint=False
    )
    for start, end, class_id, learning_rate in zip(
        bags.bounds, bags.bounds[1:], class_ids, learning_rates
    ):
        codes = bags.codes[start:end]
        rows, counts = np.unique(
            bucket_ids[concat_ranges(bounds[codes], subword_counts[codes])],
            return_counts=True,
        )
        frequencies = counts / counts.sum()
        mean_embedding = frequencies @ embeddings[rows]
        logit_grad = _softmax(mean_embedding @ weights)
        logit_grad[class_id] -= 1
        embeddings[rows] -= np.outer(learning_rate * frequencies, weights @ logit_grad)
        weights -= np.outer(learning_rate * mean_embedding, logit_grad)
        is_seen[rows] = 1
    return table, weights


def _calibrate(
    model: LanguageModel, bags: Words, class_ids: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    """Grid-search the logit scaling by holdout likelihood, then set both rejection thresholds."""
    logits, subword_counts, seen_ratios = model.evidence(bags)

    def get_true_class_probs(scaling: tuple[float, float]) -> np.ndarray:
        return _calibrated_probabilities(logits, subword_counts, *scaling)[
            np.arange(len(class_ids)), class_ids
        ]

    scaling_grid = [(2 ** (s / 2), 4.0**h) for s in range(-6, 9) for h in range(5)]
    sharpness, half_evidence = max(
        scaling_grid, key=lambda s: np.log(get_true_class_probs(s) + 1e-9).sum()
    )
    correct_scores = get_true_class_probs((sharpness, half_evidence))[
        logits.argmax(axis=1) == class_ids
    ]
    return replace(
        model,
        sharpness=sharpness,
        half_evidence=half_evidence,
        # Cap the threshold so that easily separable languages do not push it close to 1.
        min_score=(
            min(0.9, np.quantile(correct_scores, config.false_rejections))
            if len(correct_scores)
            else 0.0
        ),
        # Halve the threshold: names and jargon lower the seen-subword ratio of a valid text, but
        # an unknown script reduces it by more than half.
        min_familiarity=np.quantile(seen_ratios, config.false_rejections) / 2,
    )


def _calibrated_probabilities(
    logits: np.ndarray,
    subword_counts: np.ndarray,
    sharpness: float,
    half_evidence: float,
) -> np.ndarray:
    return _softmax(
        logits
        * (sharpness * subword_counts / (subword_counts + half_evidence))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _row_sums(
    table: np.ndarray, row_indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the table rows for each segment of `row_indices`, batching to support any length."""
    sums = np.zeros((len(bounds) - 1, table.shape[1]), table.dtype)
    for start in range(0, len(row_indices), _ROW_BATCH_SIZE):
        batch = table.take(row_indices[start : start + _ROW_BATCH_SIZE], axis=0)
        batch_bounds = np.clip(bounds - start, 0, len(batch))
        active_segments = np.flatnonzero(np.diff(batch_bounds))
        sums[active_segments] += np.add.reduceat(batch, batch_bounds[active_segments])
    return sums
