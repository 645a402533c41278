"""The in-memory part of the vector index: balanced centroids on the unit sphere, and a graph to search them."""

from collections.abc import Sequence

import numpy as np

_BISECTION_ITERATIONS = 8
_KMEANS_ITERATIONS = 3
_GRAPH_DEGREE = 24
_MAX_MATRIX_CELLS = 1 << 21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines of unit vectors to Euclidean distances, clamped so that rounding errors near zero tie."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-12))


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(_MAX_MATRIX_CELLS // len(centroids), 1)
    results = []
    for start in range(0, len(vectors), batch_size):
        neg_cosines = -(vectors[start : start + batch_size] @ centroids.T)
        topk = np.argpartition(neg_cosines, k - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                topk,
                np.take_along_axis(neg_cosines, topk, 1).argsort(1, kind="stable"),
                1,
            )
        )
    return np.concatenate(results)


def _bisect_clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Recursively bisect unit vectors into ``k`` equal-sized clusters and return their centroids."""
    if k == 1:
        return l2_normalize(vectors.mean(axis=0, keepdims=True))
    split_index = len(vectors) * (k // 2) // k
    axis = vectors[0] - vectors[(vectors @ vectors[0]).argmin()]
    for _ in range(_BISECTION_ITERATIONS):
        low, high = np.split(
            vectors[np.argsort(vectors @ axis, kind="stable")], [split_index]
        )
        axis = high.mean(axis=0) - low.mean(axis=0)
    return np.concatenate(
        [_bisect_clusters(low, k // 2), _bisect_clusters(high, k - k // 2)]
    )


def fit_balanced_centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit the centroids of ``k`` clusters of roughly equal size.

    A few k-means iterations refine the boundaries left by bisection, but are too few to unbalance the clusters.
    """
    centroids = _bisect_clusters(vectors, k)
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(
            centroids, _find_nearest_centroids(vectors, centroids, 1)[:, 0], vectors
        )
        centroids = l2_normalize(centroids)
    return centroids


def build_centroid_graph(centroids: np.ndarray) -> np.ndarray:
    """Build adjacency lists of nearest neighbours, plus skip links at power-of-two offsets to connect the graph."""
    indices = np.arange(len(centroids))
    skip_links = (
        indices[:, None] + (1 << np.arange(len(centroids).bit_length()))
    ) % len(centroids)
    return np.hstack(
        [_find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1), skip_links]
    ).astype(np.int32)


def assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, max_replicas: int, ratio: float
) -> list[np.ndarray]:
    """Assign each unit vector to its nearest posting list, and to others within ``ratio`` times that distance.

    A list is skipped if its centroid is closer to an already selected centroid than to the vector, since a query
    that probes one of the two lists is likely to probe both.
    """
    nearest = _find_nearest_centroids(vectors, centroids, 2 * max_replicas)
    candidates = centroids[nearest]
    vector_distances = _cosine_to_euclidean(
        np.einsum("vcd,vd->vc", candidates, vectors)
    )
    pairwise_distances = _cosine_to_euclidean(
        candidates @ candidates.transpose(0, 2, 1)
    )
    selected = np.zeros(nearest.shape, dtype=bool)
    selected[:, 0] = True
    for rank in range(1, nearest.shape[1]):
        redundant = (
            selected & (pairwise_distances[:, rank] < vector_distances[:, rank, None])
        ).any(axis=1)
        on_boundary = vector_distances[:, rank] <= ratio * vector_distances[:, 0]
        selected[:, rank] = (
            on_boundary & ~redundant & (selected.sum(axis=1) < max_replicas)
        )
    return [list_ids[mask] for list_ids, mask in zip(nearest, selected)]


def select_probe_lists(
    query: np.ndarray,
    centroids: np.ndarray,
    graph: np.ndarray,
    min_probes: int,
    ratio: float,
) -> np.ndarray:
    """Search the graph for the ``min_probes`` nearest lists, plus any within ``ratio`` times the nearest distance."""
    visited = np.zeros(len(centroids), dtype=bool)
    candidates = np.empty(0, dtype=np.int32)
    distances = np.empty(0)
    expanded = np.empty(0, dtype=bool)
    frontier = graph[0]
    while len(frontier):
        new_nodes = np.unique(frontier[~visited[frontier]])
        visited[new_nodes] = True
        candidates = np.append(candidates, new_nodes)
        distances = np.append(
            distances, _cosine_to_euclidean(centroids[new_nodes] @ query)
        )
        expanded = np.append(expanded, np.zeros(len(new_nodes), dtype=bool))
        nearest_distances = np.sort(distances)[:min_probes]
        in_range = distances <= max(ratio * nearest_distances[0], nearest_distances[-1])
        frontier = graph[candidates[in_range & ~expanded]].ravel()
        expanded |= in_range
    return candidates[in_range]


def min_probe_ratio(
    query: np.ndarray, list_ids: Sequence[int], centroids: np.ndarray, min_probes: int
) -> float:
    """Return the smallest ``ratio`` at which a query probes at least one of ``list_ids``."""
    distances = _cosine_to_euclidean(centroids @ query)
    radius = distances[list_ids].min()
    return (
        1.0
        if np.count_nonzero(distances < radius) < min_probes
        else float(radius / distances.min())
    )
