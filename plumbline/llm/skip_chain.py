"""A conditional random field on a graph with multiple edge types (Sutton and McCallum, 2004).

Skip edges between distant tokens create cycles, so inference uses loopy belief propagation.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.chain_crf import Adam

PROPAGATION_PASSES = 5
_STEPS = 120
_RATE = 0.35
_PENALTY = 0.02
_MIN_FEATURE_COUNT = 8


class Graph(NamedTuple):
    features: np.ndarray
    """For each feature template, a 64-bit hash of its value at each node."""
    edges: list[np.ndarray]
    """For each edge type, a row of source nodes and a row of destination nodes."""


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)


def propagate_beliefs(
    scores: np.ndarray, edges: list[np.ndarray], potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals per node and the expected label-pair counts per edge type."""
    beliefs, factors, expected = (
        scores.copy(),
        np.exp(potentials),
        np.zeros_like(potentials),
    )
    # For each edge type: log messages to the source nodes, then to the destination nodes.
    log_messages = [
        np.zeros((2, len(scores), endpoints.shape[1]), np.float32)
        for endpoints in edges
    ]
    for _ in range(PROPAGATION_PASSES):
        for endpoints, factor, messages, pair_counts in zip(
            edges, factors, log_messages, expected
        ):
            src, dst = (
                _softmax(beliefs.take(e, axis=1) - m)
                for e, m in zip(endpoints, messages)
            )
            to_src, to_dst = factor @ dst, factor.T @ src
            pair_counts[:] = factor * (src / (src * to_src).sum(axis=0) @ dst.T)
            new_messages = np.log([to_src, to_dst])
            beliefs += _scatter_add(
                endpoints.ravel(), np.hstack(new_messages - messages), scores.shape[1]
            )
            messages[:] = new_messages
    return _softmax(beliefs), expected


@dataclass
class SkipChainCrf:
    known: np.ndarray
    """Hashes of the features that have a learned weight."""
    weights: np.ndarray
    """For each label, one weight per known feature, plus a trailing zero for unknown features."""
    potentials: np.ndarray
    """For each edge type, the score of each label pair."""

    def _slots(self, features: np.ndarray) -> np.ndarray:
        feature_ids = pc.index_in(features.ravel(), pa.array(self.known)).fill_null(
            len(self.known)
        )
        return feature_ids.to_numpy().astype(np.int64).reshape(features.shape)

    def _scores(self, feature_ids: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(ids, axis=1) for ids in feature_ids)

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return the label marginals per node. The graph may omit trailing edge types."""
        return propagate_beliefs(
            self._scores(self._slots(graph.features)), graph.edges, self.potentials
        )[0]

    @classmethod
    def fit(cls, graph: Graph, labels: np.ndarray, n_labels: int) -> "SkipChainCrf":
        """Maximize the L2-regularized likelihood, using beliefs to approximate the marginals."""
        # Rare features would overfit individual mentions and leave no signal for the edge potentials.
        features, counts = np.unique(graph.features, return_counts=True)
        known = features[counts >= _MIN_FEATURE_COUNT]
        observed = np.zeros((len(graph.edges), n_labels, n_labels), np.float32)
        crf = cls(
            known, np.zeros((n_labels, len(known) + 1), np.float32), observed.copy()
        )
        for pair_counts, endpoints in zip(observed, graph.edges):
            np.add.at(pair_counts, tuple(labels[endpoints]), 1)
        one_hot_labels = np.eye(n_labels)[:, labels]
        feature_ids = crf._slots(graph.features)
        optimizer = Adam([crf.weights, crf.potentials], _RATE, _STEPS)
        for _ in range(_STEPS):
            beliefs, expected = propagate_beliefs(
                crf._scores(feature_ids), graph.edges, crf.potentials
            )
            errors = one_hot_labels - beliefs
            weights_grad = sum(
                _scatter_add(ids, errors, len(known) + 1) for ids in feature_ids
            )
            weights_grad[:, -1] = 0
            potentials_grad = observed - expected - _PENALTY * crf.potentials
            optimizer.step((weights_grad - _PENALTY * crf.weights, potentials_grad))
        return crf
