"""In-memory k-means for samples small enough to fit in a single task."""

import numpy as np

_ROWS_PER_PRODUCT = 4_096


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance. Ties go to the lowest index."""
    half_squared_norms = np.einsum("ij,ij->i", centres, centres) / 2
    batches = np.split(points, range(_ROWS_PER_PRODUCT, len(points), _ROWS_PER_PRODUCT))
    return np.concatenate(
        [(batch @ centres.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def fit_kmeans(
    points: np.ndarray, num_clusters: int, max_iter: int = 10, spherical: bool = False
) -> np.ndarray:
    """Fit `num_clusters` centroids with Lloyd's algorithm, or fewer if there are not enough distinct points.

    The result is deterministic for the same points in the same order. With `spherical`, centroids have unit norm.
    """
    rng = np.random.default_rng(0)
    projections = (points * rng.standard_normal(points.shape[1])).sum(axis=1)
    centres = points[
        rng.permutation(np.unique(projections, return_index=True)[1])[:num_clusters]
    ]
    labels = np.full(len(points), -1)
    for _ in range(max_iter):
        labels, prev_labels = nearest_centre(points, centres), labels
        if np.array_equal(labels, prev_labels):
            break
        order = np.argsort(labels, kind="stable")
        cluster_ids, offsets, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        means = np.add.reduceat(points[order], offsets) / sizes[:, None]
        norms = np.linalg.norm(means, axis=1) if spherical else np.ones(len(means))
        centres[cluster_ids[norms > 0]] = means[norms > 0] / norms[norms > 0, None]
    return centres
