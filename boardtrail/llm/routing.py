"""Learn a partitioning of vector space from a bounded sample.

The sample's k-NN graph is split into balanced partitions, and a small network is trained to predict a vector's
partition. See Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from boardtrail.llm.arrays import softmax

_GRAPH_NEIGHBOURS = 10
_MIN_PARTITION_SIZE = 32
_DIFFUSION_STEPS = 20
_REFINEMENT_STEPS = 10
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_MINIBATCH_SIZE = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A partition classifier with one hidden layer. Inputs are normalized, as similarity depends only on direction."""

    layers: list[np.ndarray]

    @property
    def parts(self) -> int:
        return len(self.layers[-1])

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self.activations(normalize_vectors(vectors))[1], axis=1, kind="stable"
        )

    def activations(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass and return the hidden activations and partition logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias


def fit_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Train a router on a sample of non-zero vectors, using fewer than ``num_partitions`` if the sample is too small."""
    points = normalize_vectors(sample)
    num_partitions = max(1, min(num_partitions, len(sample) // _MIN_PARTITION_SIZE))
    graph = build_knn_graph(points, min(_GRAPH_NEIGHBOURS + 1, len(points)))
    labels = partition_graph(points, graph, num_partitions)
    # Use the partition distribution of each point's neighbours as a soft label, so the network learns the probe order.
    targets = np.zeros((len(points), num_partitions), np.float32)
    np.add.at(
        targets, (np.arange(len(points))[:, None], labels[graph]), 1 / graph.shape[1]
    )
    return _train_network(points, targets, np.random.default_rng(seed))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest neighbours, including the point itself."""
    batches = (
        points[start : start + _MINIBATCH_SIZE]
        for start in range(0, len(points), _MINIBATCH_SIZE)
    )
    return np.vstack(
        [
            np.argpartition(batch @ points.T, -k, axis=1)[:, -k:].copy()
            for batch in batches
        ]
    )


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each point to a partition by recursive graph bisection. Partition sizes are equal up to rounding."""
    labels = np.zeros(len(points), np.int64)
    pending = [(np.arange(len(points)), num_partitions)]
    while pending:
        members, count = pending.pop()
        if count > 1:
            local_indices = np.full(len(points), -1)
            local_indices[members] = np.arange(len(members))
            is_upper = _bisect(
                points[members],
                local_indices[graph[members]],
                len(members) * (count // 2) // count,
            )
            labels[members[is_upper]] += count // 2
            pending += [
                (members[~is_upper], count // 2),
                (members[is_upper], count - count // 2),
            ]
    return labels


def _bisect(points: np.ndarray, graph: np.ndarray, lower_size: int) -> np.ndarray:
    """Bisect a graph with few cut edges, leaving ``lower_size`` points on the lower side. External edges are -1.

    The first principal component is diffused along the edges, which aligns it with the graph's sparsest cut. Refinement
    then moves points to the side containing more of their neighbours while keeping both sizes fixed.
    """
    nodes = np.nonzero(graph >= 0)[0]
    neighbours = graph[graph >= 0]
    sources = np.append(nodes, neighbours)
    targets = np.append(neighbours, nodes)
    degrees = np.maximum(np.bincount(sources, minlength=len(points)), 1)

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(sources, values[targets], len(points)) / degrees

    def is_upper_side(values: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(values, kind="stable")) >= lower_size

    centred = points - points.mean(axis=0)
    signal = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    for _ in range(_DIFFUSION_STEPS):
        signal = (signal + average_neighbours(signal)) / 2
    signal = is_upper_side(signal).astype(float)
    for _ in range(_REFINEMENT_STEPS):
        signal = (signal + average_neighbours(is_upper_side(signal))) / 2
    return is_upper_side(signal)


def _train_network(
    points: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Router:
    """Minimise the cross-entropy with Adam."""
    hidden_weights = rng.normal(0, 1, (points.shape[1], _HIDDEN_UNITS))
    output_weights = rng.normal(0, 1 / _HIDDEN_UNITS, (_HIDDEN_UNITS, targets.shape[1]))
    router = Router(
        [
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            output_weights,
            np.zeros(targets.shape[1]),
        ]
    )
    moments = [np.zeros((2, *layer.shape)) for layer in router.layers]
    for step in range(_TRAINING_STEPS):
        rows = rng.integers(len(points), size=_MINIBATCH_SIZE)
        hidden, logits = router.activations(points[rows])
        output_grad = (softmax(logits) - targets[rows]) / _MINIBATCH_SIZE
        hidden_grad = output_grad @ output_weights.T * (hidden > 0)
        gradients = (
            points[rows].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad,
            output_grad.sum(axis=0),
        )
        for layer, (first_moment, second_moment), gradient in zip(
            router.layers, moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return router
