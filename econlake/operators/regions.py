"""Two-level centroid index that assigns a vector to a cell without scanning every centroid.

The c cells of a type are clustered into about sqrt(c) *regions*. A vector is compared with the regions, then only
with the cells of the nearest few. With c = sqrt(n), assigning n vectors takes about n^1.25 dot products, not n^1.5.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from econlake import schemas
from econlake.functions.batches import batch_udf
from econlake.functions.clustering import fit_kmeans, nearest_centre
from econlake.functions.vectors import as_directions, group_indices_by_value
from econlake.operators.centres import MAX_BROADCAST_CENTROIDS, Centroids
from econlake.operators.neighbors import quantize_similarities

_VECTOR_BATCH_SIZE = 4_096


class Regions(NamedTuple):
    """One type's region centroids (`directions`) and the region index of each cell centroid (`owns`)."""

    directions: np.ndarray
    owns: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "Regions":
        """Cluster unit-length centroids into regions with spherical k-means."""
        directions = fit_kmeans(
            centroids, math.ceil(math.sqrt(len(centroids))), spherical=True
        )
        non_empty, assignments = np.unique(
            nearest_centre(centroids, directions), return_inverse=True
        )
        return cls(directions[non_empty], assignments)

    def depths(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based rank of every region for each vector, most similar first."""
        similarities = quantize_similarities(vectors @ self.directions.T)
        return np.argsort(-similarities, axis=1, kind="stable").argsort(axis=1) + 1

    def nearest(
        self,
        vectors: np.ndarray,
        centroids: np.ndarray,
        current: np.ndarray,
        probes: int,
    ) -> np.ndarray:
        """Return the index of each vector's nearest centroid, breaking ties by lowest index.

        The candidates are the vector's `current` centroid and those in its `probes` nearest regions.
        """
        # Pack descending similarity and ascending centroid index into a single integer sort key.
        best_keys = current - quantize_similarities(
            np.einsum("ij,ij->i", vectors, centroids[current])
        ) * len(centroids)
        for region, is_probed in enumerate(self.depths(vectors).T <= probes):
            members = np.flatnonzero(self.owns == region)
            sort_keys = members - quantize_similarities(
                vectors[is_probed] @ centroids[members].T
            ) * len(centroids)
            best_keys[is_probed] = np.minimum(
                best_keys[is_probed], sort_keys.min(axis=1)
            )
        return best_keys % len(centroids)


class RoutedCentroids(Centroids):
    """Cell centroids grouped into regions. Falls back to a tiled full scan if there are too many to broadcast."""

    def __init__(self, df: DataFrame, broadcast_limit: int = MAX_BROADCAST_CENTROIDS):
        super().__init__(df, broadcast_limit)
        self._regions = None
        if self._shared is not None:
            regions = {
                ref_type: Regions.of(centroids)
                for ref_type, (*_, centroids) in self._shared.value[1].items()
            }
            self._regions = df.sparkSession.sparkContext.broadcast(regions)

    def release(self) -> None:
        """Unpersist the broadcast centroids and regions once they have been superseded."""
        super().release()
        if self._regions is not None:
            self._regions.unpersist()

    def route(self, vectors: DataFrame, probes: int) -> DataFrame:
        """Assign each vector the nearest `cell` in its `probes` nearest regions, unless its current cell is nearer.

        Probing every region is equivalent to `assign`.
        """
        if self._regions is None:
            return self.assign(vectors)

        def find_nearest_cells(
            regions, cells, centroids, unit_vectors, centroid_indices
        ) -> np.ndarray:
            return cells[
                regions.nearest(unit_vectors, centroids, centroid_indices, probes)
            ]

        current_cell = col("cell") if "cell" in vectors.columns else lit(0)
        return vectors.withColumn(
            "cell", self._per_vector(find_nearest_cells, current_cell)
        )

    def depth(self, cell: Column) -> Column:
        """Return the number of regions a vector must probe to reach `cell`."""

        def get_region_ranks(
            regions, cells, centroids, unit_vectors, centroid_indices
        ) -> np.ndarray:
            return regions.depths(unit_vectors)[
                np.arange(len(centroid_indices)), regions.owns[centroid_indices]
            ]

        return (
            lit(1)
            if self._regions is None
            else self._per_vector(get_region_ranks, cell)
        )

    def _per_vector(self, func: Callable[..., np.ndarray], cell: Column) -> Column:
        """Apply `func` to batches of vectors of the same `ref_type` in a UDF.

        `func` receives the type's regions, cells and centroids, the unit vectors, and each `cell`'s centroid index.
        """
        centroids_broadcast = self._shared
        regions_broadcast = self._regions

        @batch_udf(schemas.INT)
        def apply_by_type(
            ref_types: pa.Array, embeddings: pa.Array, input_cells: pa.Array
        ) -> pa.Array:
            result = np.full(len(ref_types), -1, np.int32)
            cell_ids = input_cells.fill_null(0).to_numpy()
            for ref_type, rows in group_indices_by_value(ref_types):
                if ref_type in regions_broadcast.value:
                    cells, _, centroids = centroids_broadcast.value[1][ref_type]
                    for batch in np.array_split(
                        rows, -(-len(rows) // _VECTOR_BATCH_SIZE)
                    ):
                        unit_vectors = as_directions(embeddings.take(batch))
                        indices = np.searchsorted(cells[:-1], cell_ids[batch])
                        result[batch] = func(
                            regions_broadcast.value[ref_type],
                            cells,
                            centroids,
                            unit_vectors,
                            indices,
                        )
            return pa.array(result, mask=result < 0)

        return apply_by_type("ref_type", "embedding", cell)
