"""Learn a space partitioning from a sample of vectors (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a softmax
classifier learns which partitions contain a vector's neighbours. Vector magnitude is ignored.
"""

from dataclasses import dataclass

import numpy as np

from kerbside.llm.batches import rank_within_runs

_ROW_BATCH_SIZE = 256
_DIFFUSION_STEPS = 3
_BALANCING_PASSES = 4

# Partitioning and softmax training stop after this many consecutive steps without _MIN_GAIN.
_EARLY_STOPPING_PATIENCE = 3
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier that routes vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self._odds(vectors), axis=1, kind="stable")

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._odds(vectors).argmax(axis=1)

    def _odds(self, vectors: np.ndarray) -> np.ndarray:
        return _normalize_vectors(vectors) @ self.weights + self.bias


def fit_router(sample: np.ndarray, num_partitions: int, degree: int = 12) -> Router:
    """Partition the sample's k-NN graph (k = ``degree``) and fit a router to the partitions.

    Normalized vectors are deduplicated, since a classifier cannot separate identical vectors
    assigned to different partitions.
    """
    unit_vectors = _normalize_vectors(sample)
    unit_vectors = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
    ]
    if min(num_partitions, len(unit_vectors)) <= 1:
        return Router(
            np.zeros((sample.shape[1], num_partitions)), np.zeros(num_partitions)
        )
    graph = build_knn_graph(unit_vectors, min(degree, len(unit_vectors) - 1))
    membership = np.eye(num_partitions, dtype=np.float32)[
        partition_graph(graph, num_partitions)
    ]
    return _fit_softmax(unit_vectors, _diffuse_membership(membership, graph))


def build_knn_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each unit vector's ``degree`` nearest neighbours, excluding itself."""
    graph = np.empty((len(unit_vectors), degree), np.intp)
    for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
        distances = -unit_vectors[start : start + _ROW_BATCH_SIZE] @ unit_vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + _ROW_BATCH_SIZE] = np.argpartition(distances, degree - 1)[
            :, :degree
        ]
    return graph


def partition_graph(graph: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign nodes to partitions with a small edge cut, capping sizes at the mean, rounded up.

    Alternates between diffusing memberships along the edges and reassigning nodes by affinity,
    until the cut stops improving (threshold dynamics; Jacobs et al., 2018).
    """
    best_labels = labels = np.arange(len(graph)) % num_partitions
    best_uncut_ratio, stalled_steps = 0.0, 0
    while stalled_steps < _EARLY_STOPPING_PATIENCE:
        affinity = np.eye(num_partitions, dtype=np.float32)[labels]
        for _ in range(_DIFFUSION_STEPS):
            affinity = _diffuse_membership(affinity, graph)
        labels = _assign_partitions(affinity)
        uncut_ratio = np.mean(labels[graph] == labels[:, None])
        stalled_steps = (
            0 if uncut_ratio > best_uncut_ratio * (1 + _MIN_GAIN) else stalled_steps + 1
        )
        if uncut_ratio > best_uncut_ratio:
            best_labels = labels
            best_uncut_ratio = uncut_ratio
    return best_labels


def _diffuse_membership(membership: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Average each node's membership with that of its neighbours."""
    total = membership.copy()
    for neighbours in graph.T:
        total += membership[neighbours]
    return total / (graph.shape[1] + 1)


def _assign_partitions(affinity: np.ndarray) -> np.ndarray:
    """Greedily assign nodes to their best partition with spare capacity, highest affinity first."""
    num_nodes, num_partitions = affinity.shape
    affinity = affinity + 1e-9
    for _ in range(_BALANCING_PASSES):
        affinity /= affinity.sum(axis=0)
        affinity /= affinity.sum(axis=1, keepdims=True)
    labels = np.full(num_nodes, -1)
    capacity = np.full(num_partitions, -(-num_nodes // num_partitions))
    while len(unassigned := np.flatnonzero(labels < 0)):
        choices = np.where(capacity > 0, affinity[unassigned], -1).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, choices], choices))
        accepted = order[rank_within_runs(choices[order]) < capacity[choices[order]]]
        labels[unassigned[accepted]] = choices[accepted]
        capacity -= np.bincount(choices[accepted], minlength=num_partitions)
    return labels


def _fit_softmax(unit_vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Minimize cross-entropy on whitened inputs using gradient descent with momentum."""
    mean = unit_vectors.mean(axis=0)
    variances, axes = np.linalg.eigh(np.atleast_2d(np.cov(unit_vectors.T)))
    whitening = (
        axes / np.sqrt(np.abs(variances) + 0.01 * variances.max() + 1e-9)
    ).astype("f4")
    inputs = np.column_stack(
        [(unit_vectors - mean) @ whitening, np.ones(len(unit_vectors), "f4")]
    )

    best_weights = weights = velocity = np.zeros(
        (inputs.shape[1], targets.shape[1]), np.float32
    )
    best_loss = np.inf
    stalled_steps = 0
    learning_rate = targets.shape[1] ** 0.5 / 2
    while stalled_steps < _EARLY_STOPPING_PATIENCE:
        log_probs = inputs @ weights
        log_probs -= log_probs.max(axis=1, keepdims=True)
        log_probs -= np.log(np.exp(log_probs).sum(axis=1, keepdims=True))
        loss = -np.sum(targets * log_probs) / len(inputs)
        stalled_steps = 0 if loss < best_loss - _MIN_GAIN else stalled_steps + 1
        if loss < best_loss:
            best_weights, best_loss = weights, loss
        velocity = 0.8 * velocity + inputs.T @ (np.exp(log_probs) - targets) / len(
            inputs
        )
        weights = weights - learning_rate * velocity
    coefficients = whitening @ best_weights[:-1]
    return Router(coefficients, best_weights[-1] - mean @ coefficients)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
