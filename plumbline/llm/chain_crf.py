"""A linear-chain conditional random field over hashed word features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from plumbline.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)


class Features(NamedTuple):
    """Hashed features per word: word i has ``buckets[offsets[i] : offsets[i + 1]]``."""

    buckets: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Features":
        sizes = np.diff(self.offsets)[indices]
        return Features(
            self.buckets[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    All sequences run as one batch, with words packed in time-major order, longest sequence first.
    """
    lengths = np.diff(offsets)
    positions = concat_ranges(0, lengths)
    batch_sizes = np.bincount(positions, minlength=1)
    step_offsets = sizes_to_offsets(batch_sizes)
    packed_idx = (
        step_offsets[positions]
        + np.argsort(np.argsort(-lengths))[parent_indices(offsets)]
    )
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    factors = np.exp(transitions)
    ones = np.ones_like(transitions)

    bounds = step_offsets.tolist()
    step_slices = [
        (slice(prev, prev + end - start), slice(start, end))
        for prev, start, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr in step_slices:
        alpha = forward[prev] @ factors * emissions[curr]
        forward[curr] = alpha / (alpha @ ones)
    for prev, curr in reversed(step_slices):
        beta = (backward[curr] * emissions[curr]) @ factors.T
        backward[prev] = beta / (beta @ ones)

    target_idx = np.arange(batch_sizes[0], len(scores))
    sources = forward.take(
        target_idx - np.repeat(batch_sizes[:-1], batch_sizes[1:]), axis=0
    )
    targets = (backward * emissions)[batch_sizes[0] :]
    expected = factors * (
        sources.T @ (targets / ((sources @ factors * targets) @ ones))
    )
    marginals = (forward * backward)[packed_idx]
    return marginals / (marginals @ ones), expected


@dataclass
class ChainCrf:
    weights: np.ndarray
    """One row of feature weights for each label."""
    transitions: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        buckets, offsets = features
        return np.column_stack(
            [segment_sums(w.take(buckets), offsets, w.dtype) for w in self.weights]
        )

    def gradients(
        self, features: Features, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients of the labelled sequences' log likelihood."""
        marginals, expected = forward_backward(
            self.scores(features), offsets, self.transitions
        )
        errors = np.eye(len(self.weights))[labels] - marginals
        sizes = np.diff(features.offsets)
        n_buckets = self.weights.shape[1]
        weight_grads = [
            np.bincount(features.buckets, e.repeat(sizes), n_buckets) for e in errors.T
        ]
        source_idx = np.flatnonzero(np.diff(parent_indices(offsets)) == 0)
        observed = np.zeros_like(expected)
        np.add.at(observed, (labels[source_idx], labels[source_idx + 1]), 1)
        return np.array(weight_grads), observed - expected


class Adam:
    """In-place gradient ascent using running averages of the gradients and their squares."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float, steps: int):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.taken = 0
        self.moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: tuple[np.ndarray, ...]) -> None:
        """Apply one update. The learning rate decays linearly to zero over ``steps`` updates."""
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for param, (mean, mean_square), gradient in zip(
            self.parameters, self.moments, gradients
        ):
            gradient = gradient.astype(param.dtype)
            mean += (gradient - mean) / min(self.taken, 5)
            mean_square += (gradient**2 - mean_square) / min(self.taken, 10)
            param += learning_rate * mean / (np.sqrt(mean_square) + 0.1)
