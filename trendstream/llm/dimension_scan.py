"""Top-k inner product search over one list of vectors, pruning candidates on partial distances.

After a random rotation, the leading dimensions of two unit vectors give an unbiased sample of their
distance. Dimensions are therefore scanned in blocks, and after each block a hypothesis test prunes
candidates that are already too far to beat the query's k-th best. See Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations", 2023. An inner product p corresponds to a squared distance of
2 - 2p / (|q| |x|) between the unit vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendstream.llm import arrays

_PAIRS_PER_PASS = 1 << 17
_PRODUCTS_PER_PASS = 1 << 20

# Distances are float32, so candidates this close to the limit are still scored exactly.
_ROUNDING_TOLERANCE = 1e-4


class Hits(NamedTuple):
    """Pairs of query and candidate row indices, with their exact inner products."""

    queries: np.ndarray = np.empty(0, np.int64)
    candidates: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    def best_with(self, other: Hits, k: int, thresholds: np.ndarray) -> Hits:
        """Merge with `other` and keep the top `k` per query, breaking ties by lowest candidate.

        Updates `thresholds` in place to the k-th best score of each query that has `k` hits.
        """
        queries, candidates, scores = map(np.concatenate, zip(self, other))
        order = np.lexsort((candidates, -scores, queries))
        ranks = arrays.concat_ranges(1, np.bincount(queries))
        kth, top_k = order[ranks == k], order[ranks <= k]
        thresholds[queries[kth]] = scores[kth]
        return Hits(queries[top_k], candidates[top_k], scores[top_k])


@dataclass(frozen=True)
class DimensionScan:
    """A pruned scan defined by a `rotation` matrix, a `block` size and a confidence `margin`.

    With `margin` 2.1, a borderline candidate is wrongly pruned less than once in 10,000.
    """

    rotation: np.ndarray
    block: int = 16
    margin: float = 2.1

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top `k` `vectors` that score at or above its threshold."""
        query_blocks, query_norms = self._column_blocks(queries)
        blocks, norms = self._column_blocks(vectors)
        hits = Hits()
        thresholds = thresholds.copy()
        start = 0
        while start < len(vectors):
            # Batches start small and grow, because each one tightens the thresholds for the next.
            stop = start + max(min(3 * start, _PAIRS_PER_PASS // len(queries)), 2 * k)
            with np.errstate(over="ignore"):
                cosines = (
                    (thresholds / query_norms)[:, None] / norms[start:stop]
                ).clip(-2, 2)
            limits = (2 + _ROUNDING_TOLERANCE - 2 * cosines).astype(np.float32)
            query_idx, candidate_idx = self.survivors(
                query_blocks, blocks[:, start:stop], limits
            )
            scores = _inner_products(queries, query_idx, vectors, start + candidate_idx)
            mask = scores >= thresholds[query_idx]
            hits = hits.best_with(
                Hits(query_idx[mask], start + candidate_idx[mask], scores[mask]),
                k,
                thresholds,
            )
            start = stop
        return hits

    def survivors(
        self, queries: np.ndarray, candidates: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of pairs not pruned by the distance `limits`.

        Both `queries` and `candidates` must be in column block layout.
        """
        factors = self._test_factors()
        sq_norms = [
            np.einsum("nd,nd->n", side[0], side[0]) for side in (queries, candidates)
        ]
        distances = (
            sq_norms[0][:, None] + sq_norms[1] - 2 * queries[0] @ candidates[0].T
        )
        active = np.flatnonzero(distances <= factors[0] * limits)
        query_idx, candidate_idx = np.divmod(active, distances.shape[1])
        distances = distances.take(active)
        limits = limits.take(active)
        for query_block, block, factor in zip(queries[1:], candidates[1:], factors[1:]):
            diffs = query_block.take(query_idx, axis=0) - block.take(
                candidate_idx, axis=0
            )
            distances += np.einsum("nd,nd->n", diffs, diffs)
            active = np.flatnonzero(distances <= factor * limits)
            query_idx = query_idx[active]
            candidate_idx = candidate_idx[active]
            distances = distances[active]
            limits = limits[active]
        return query_idx, candidate_idx

    def _test_factors(self) -> np.ndarray:
        """Return upper confidence bounds on the fraction of squared distance seen after each block.

        The margin shrinks with the number of remaining dimensions, so the last test is exact.
        """
        dimensions = len(self.rotation)
        scanned = np.minimum(
            np.arange(0, dimensions, self.block) + self.block, dimensions
        )
        ratio = scanned / dimensions
        return (ratio * (1 + self.margin * np.sqrt((1 - ratio) / scanned)) ** 2).astype(
            np.float32
        )

    def _column_blocks(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return rotated unit vectors shaped (block, vector, dimension), and the original norms."""
        normalized, norms = normalize_vectors(vectors)
        rotated = np.pad(
            normalized @ self.rotation, ((0, 0), (0, -len(self.rotation) % self.block))
        )
        blocks = rotated.reshape(len(vectors), -1, self.block).swapaxes(0, 1)
        return np.ascontiguousarray(blocks, np.float32), norms


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < arrays.row_lengths(vectors)[:, None]] = (
        vectors.flatten()
    )
    return matrix


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Rows must be nonzero.

    Rows are rescaled first to avoid overflow and underflow.
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (max_abs * norms).ravel()


def _inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products pair by pair, so equal vectors score the same at any position."""
    scores = np.empty(len(query_idx))
    batch_size = _PRODUCTS_PER_PASS // queries.shape[1] + 1
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[query_idx[batch]] * vectors[candidate_idx[batch]]).sum(
            axis=1
        )
    return scores
