"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance.

Each node partitions points by whether they lie within its radius of a vantage point. By the
triangle inequality, a subtree can only contain neighbours within ``max_distance`` of a query if its
distance range is within ``max_distance`` of the query's own distance from the vantage point.
Fingerprints are unsigned in this module.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 96

_NUM_VANTAGE_CANDIDATES = 16
_DISTANCE_SAMPLE_SIZE = 256
_PROBE_BATCH_SIZE = 2048


class Ball(NamedTuple):
    """The Hamming ball that defines a node's inner partition."""

    vantage: np.uint64
    radius: int

    def margins(self, points: np.ndarray) -> np.ndarray:
        """Return each point's signed distance to the boundary in bits; zero or less is inside."""
        return np.bitwise_count(points ^ self.vantage).astype(np.int8) - self.radius


def find_median_split(points: np.ndarray) -> Ball:
    """Return a ball containing about half the points.

    The vantage point is the candidate with the highest distance variance. Given two or more
    distinct points, both sides of the split are non-empty.
    """
    if not len(points):
        return Ball(np.uint64(0), 32)
    candidates, sample = (
        points[:: len(points) // n + 1]
        for n in (_NUM_VANTAGE_CANDIDATES, _DISTANCE_SAMPLE_SIZE)
    )
    vantage = candidates[
        np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
    ]
    cumulative_counts = np.bincount(np.bitwise_count(points ^ vantage)).cumsum()
    return Ball(vantage, int(np.abs(cumulative_counts - len(points) / 2).argmin()))


class ShardTree:
    """The top levels of a vantage-point tree, fitted to a sample, with one shard per leaf."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.shards = 1 << depth
        self._balls: dict[int, Ball] = {}
        points_by_node = {1: sample}
        for node in range(1, self.shards):
            points = points_by_node.pop(node)
            self._balls[node] = ball = find_median_split(points)
            is_outside = ball.margins(points) > 0
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_outside],
                points[is_outside],
            )

    def route(
        self, points: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard's ID, the indices of the points it owns and the indices of its queries.

        A point queries its own shard and shards whose boundaries are within ``max_distance``. At
        the node that separates a pair, only the inner point is replicated to the other side,
        because each pair only needs to be compared once.
        """
        stack = [(1, np.arange(len(points)), np.ones(len(points), bool))]
        while stack:
            node, indices, is_owned = stack.pop()
            if node >= self.shards:
                yield node - self.shards, indices[is_owned], indices
                continue
            margins = self._balls[node].margins(points[indices])
            inner_mask = margins <= np.where(is_owned, 0, max_distance)
            outer_mask = margins > -max_distance
            stack.append((2 * node, indices[inner_mask], is_owned[inner_mask]))
            stack.append(
                (
                    2 * node + 1,
                    indices[outer_mask],
                    (is_owned & (margins > 0))[outer_mask],
                )
            )


def iter_pairs_within_distance(
    points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all unequal (query, point) pairs within ``max_distance`` bits, in bounded batches.

    The tree is built lazily as all queries traverse it together, skipping unvisited branches.
    """
    stack = [(np.unique(points), queries)]
    while stack:
        points, queries = stack.pop()
        if len(points) > LEAF_SIZE and len(queries):
            ball = find_median_split(points)
            is_outside = ball.margins(points) > 0
            margins = ball.margins(queries)
            stack.append((points[~is_outside], queries[margins <= max_distance]))
            stack.append((points[is_outside], queries[margins > -max_distance]))
            continue
        for start in range(0, len(queries), _PROBE_BATCH_SIZE):
            batch = queries[start : start + _PROBE_BATCH_SIZE]
            match_indices = np.flatnonzero(
                np.bitwise_count(batch[:, None] ^ points) <= max_distance
            )
            left = batch[match_indices // len(points)]
            right = points[match_indices % len(points)]
            if (is_distinct := left != right).any():
                yield left[is_distinct], right[is_distinct]
