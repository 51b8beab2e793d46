"""Cumulative-link (proportional odds) regression on sets of hashed features (McCullagh 1980).

A text's score is the sum of its feature weights, and the probability that its grade
exceeds level `k` is `sigmoid(score - thresholds[k])`. Weights are shared across all levels.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3


class OrdinalModel(NamedTuple):
    """A fitted model: grades in ascending order, thresholds between them and nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_ordinal(
    examples: Sequence[np.ndarray],
    grades: np.ndarray,
    penalty: float,
    max_features: int,
) -> OrdinalModel:
    """Maximise the likelihood of `grades` using proximal Adam with an adaptive elastic net penalty.

    Each example is an array of distinct features. Only the `max_features` features most associated
    with a grade are fitted, and stronger associations are penalised less. This lets one predictive
    word determine a long text's grade without noise from thousands of common words.
    """
    levels, labels = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return OrdinalModel(levels, np.empty(0), np.empty(0, np.int64), np.empty(0))
    n_features = max(features.max(initial=0) for features in examples) + 1
    selected_features, strength = _select_features(
        examples, labels, n_features, max_features
    )
    feature_to_column = np.full(n_features, -1, np.int32)
    feature_to_column[selected_features] = np.arange(len(selected_features))
    example_columns = [
        indices[indices >= 0] for indices in map(feature_to_column.take, examples)
    ]
    rows = np.repeat(np.arange(len(example_columns)), list(map(len, example_columns)))
    columns = np.concatenate(example_columns, dtype=np.intp)

    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(grades)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    # Parameterise as the first threshold followed by log gaps, so thresholds always stay ordered.
    params = np.concatenate(
        [
            np.zeros(len(selected_features)),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights, spacing = np.split(params, [len(selected_features)])
    shrinkage = penalty / strength**2
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(rows, weights[columns], len(grades))
        grad_scores, grad_spacing = compute_gradients(scores, spacing, labels)
        grad_weights = (
            np.bincount(columns, grad_scores[rows], len(selected_features))
            + 0.1 * shrinkage * weights
        )
        gradient = np.concatenate([grad_weights, grad_spacing])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_sizes = (
            _LEARNING_RATE
            * (1 - step / (_TRAINING_STEPS + 1))
            / np.sqrt(second_moment / (1 - 0.99**step) + 1e-8)
        )
        params -= step_sizes * first_moment / (1 - 0.9**step)
        soft_threshold = step_sizes[: len(selected_features)] * shrinkage
        weights -= np.clip(weights, -soft_threshold, soft_threshold)
    return OrdinalModel(
        levels,
        spacing_to_thresholds(spacing),
        selected_features[weights != 0],
        weights[weights != 0],
    )


def spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert the first threshold and subsequent log gaps to ascending thresholds."""
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def compute_gradients(
    scores: np.ndarray, spacing: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood with respect to `scores` and `spacing`.

    The probability of a level between thresholds `a < b` factors into `sigmoid(b - score)`,
    `sigmoid(score - a)` and `1 - exp(a - b)`, which is numerically stable in the tails.
    """
    edges = np.concatenate([[-np.inf], spacing_to_thresholds(spacing), [np.inf]])
    prob_above = 0.5 + 0.5 * np.tanh(0.5 * (scores - edges[labels + 1]))
    prob_below = 0.5 + 0.5 * np.tanh(0.5 * (edges[labels] - scores))
    grad_thresholds = (
        np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
    )
    grad_spacing = np.cumsum(grad_thresholds[::-1])[::-1]
    gaps = np.exp(spacing[1:])
    gap_term = np.bincount(labels)[1:-1] * np.exp(-gaps) / -np.expm1(-gaps)
    grad_spacing[1:] = (grad_spacing[1:] - gap_term) * gaps
    return prob_above - prob_below, grad_spacing


def _select_features(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select top features by absolute log odds ratio at any threshold, minus its standard error."""

    def count_features(row_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(n_features, np.float32)
        for row in np.flatnonzero(row_mask):
            counts[examples[row]] += 1
        return counts

    doc_freq = count_features(labels >= 0)
    candidates = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[candidates]
    strength = np.zeros(len(candidates), np.float32)
    for level in range(labels.max()):
        lower_doc_freq = count_features(labels <= level)[candidates]
        n_lower = int((labels <= level).sum())
        # Scale pseudo-counts by group size so that rarity alone does not imply an association.
        groups = [
            (lower_doc_freq, n_lower),
            (doc_freq - lower_doc_freq, len(labels) - n_lower),
        ]
        a, b, c, d = (
            cell + 2 * n / len(labels)
            for freq, n in groups
            for cell in (freq, n - freq)
        )
        std_error = np.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        strength = np.maximum(strength, np.abs(np.log(a * d / (b * c))) - std_error)
    top_indices = np.argsort(-strength, kind="stable")[
        : min(max_features, np.count_nonzero(strength))
    ]
    return candidates[top_indices], strength[top_indices]
