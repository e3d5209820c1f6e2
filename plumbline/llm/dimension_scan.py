"""Scans vectors one block of dimensions at a time, pruning distant candidates early.

After a random rotation, the squared distance over d of D dimensions is close to d/D of the total.
A candidate is pruned once its partial distance rejects the hypothesis that it lies within the
query radius (Gao and Long, 2023).
"""

from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16
# Tolerance relative to the query norm, so rounding error from the rotation does not prune ties.
_ROUNDING = 1e-9


def make_random_rotation(dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Return a random distance-preserving matrix that maps into whole blocks of dimensions."""
    padded_dimensions = -(-dimensions // BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    return np.linalg.qr(rng.normal(size=(padded_dimensions, dimensions))).Q.T


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Reshape vectors to [block, vector, dimension] so each block is contiguous in memory."""
    return np.ascontiguousarray(
        rotated.reshape(len(rotated), -1, BLOCK_DIMENSIONS).swapaxes(0, 1)
    )


def _squared_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.square(vectors - query).sum(axis=1)


class Cell(NamedTuple):
    """A size-bounded chunk of one inverted list in the index."""

    ids: np.ndarray
    blocks: np.ndarray
    originals: np.ndarray

    def _distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_distances(self.originals[rows], query))

    def survivors(
        self,
        query_id: int,
        query: np.ndarray,
        rotated_query: np.ndarray,
        radius: float,
        k: int,
        margin: float,
    ) -> np.ndarray:
        """Return the row indices left after pruning. ``rotated_query`` is [block, dimension]."""
        rows = np.flatnonzero(self.ids != query_id)
        partial_dist = _squared_distances(self.blocks[0], rotated_query[0])[rows]
        if len(rows) > k:
            top_k_rows = rows[np.argpartition(partial_dist, k)[:k]]
            radius = min(radius, self._distances(top_k_rows, query).max())
        scanned_dims = np.arange(1, len(rotated_query) + 1) * BLOCK_DIMENSIONS
        ratios = np.minimum(
            scanned_dims / scanned_dims[-1] * (1 + margin / np.sqrt(scanned_dims)) ** 2,
            1,
        )
        thresholds = (
            ratios * (radius + _ROUNDING * (radius + np.linalg.norm(query))) ** 2
        )
        for block, threshold in enumerate(thresholds):
            if block:
                partial_dist += _squared_distances(
                    self.blocks[block][rows], rotated_query[block]
                )
            rows = rows[partial_dist <= threshold]
            partial_dist = partial_dist[partial_dist <= threshold]
        return rows

    def nearest(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact distances of the k nearest ``rows``, breaking ties by lowest id."""
        ids = self.ids[rows]
        distances = self._distances(rows, query)
        top_k = np.lexsort([ids, distances])[:k]
        return ids[top_k], distances[top_k]
