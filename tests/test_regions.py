import numpy as np
import pytest
from pyspark.sql.functions import col

from econlake import schemas
from econlake.operators import vector_index
from econlake.operators.regions import Regions, RoutedCentroids
from tests.support import frame, rows

VECTOR_SCHEMA = "ref_type string, ref_id string, embedding array<double>"


def unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_unit_vectors(count: int, seed: int) -> np.ndarray:
    return unit(np.random.default_rng(seed).standard_normal((count, 12)))


def make_vectors(spark, matrix: np.ndarray, ref_type: str = "a"):
    return frame(
        spark,
        VECTOR_SCHEMA,
        [(ref_type, f"{n:05d}", row) for n, row in enumerate(matrix.tolist())],
    ).coalesce(3)


def test_routing_reaches_high_recall_with_small_fraction_of_centroids():
    centroids = random_unit_vectors(4_096, 0)
    vectors = random_unit_vectors(2_000, 1)
    tuning_vectors = random_unit_vectors(2_000, 2)
    regions = Regions.of(centroids)
    exact_cells = (vectors @ centroids.T).argmax(axis=1)
    initial_cells = np.zeros(len(vectors), int)
    depths = regions.depths(tuning_vectors)[
        np.arange(len(tuning_vectors)),
        regions.owns[(tuning_vectors @ centroids.T).argmax(axis=1)],
    ]
    num_probes = np.quantile(depths, vector_index.TARGET_ROUTING_RECALL)
    assert np.mean(regions.depths(vectors)[:, regions.owns] <= num_probes) < 0.25
    assert (
        np.mean(
            regions.nearest(vectors, centroids, initial_cells, num_probes)
            == exact_cells
        )
        > 0.98
    )
    assert np.array_equal(
        regions.nearest(vectors, centroids, initial_cells, 64), exact_cells
    )
    assert np.array_equal(
        regions.nearest(vectors, centroids, exact_cells, 1), exact_cells
    )


def test_centroid_ties_are_broken_by_lowest_index():
    centroids = np.vstack([np.tile(random_unit_vectors(5, 0), (4, 1)), np.zeros(12)])
    assert (
        Regions.of(centroids)
        .nearest(centroids[:20], centroids, np.arange(20), 5)
        .tolist()
        == [0, 1, 2, 3, 4] * 4
    )


def test_vector_is_routed_to_nearest_cell_iff_enough_regions_are_probed(spark):
    centroids = random_unit_vectors(100, 0)
    matrix = random_unit_vectors(300, 1)
    centroid_rows = [
        ("a", 3 * n + 1, 1, row) for n, row in enumerate(centroids.tolist())
    ]
    router = RoutedCentroids(frame(spark, schemas.INDEX_CENTROIDS, centroid_rows))
    vectors_df = make_vectors(spark, matrix).union(
        make_vectors(spark, matrix[:1], "without centres")
    )
    routed_df = router.route(router.assign(vectors_df, "nearest"), 2).withColumn(
        "depth", router.depth(col("nearest"))
    )
    *assigned_rows, unassigned_row = rows(
        routed_df, "ref_type", "ref_id", "cell", "nearest", "depth"
    )

    assert unassigned_row[2:] == (None, None, None)
    assert [nearest for *_, nearest, _ in assigned_rows] == (
        3 * (matrix @ centroids.T).argmax(axis=1) + 1
    ).tolist()
    outcomes = {
        (cell == nearest, depth <= 2)
        for *_, cell, nearest, depth in assigned_rows
        if nearest > 1
    }
    assert outcomes == {(True, True), (False, False)}


def test_clustering_converges_when_only_a_sample_is_compared_with_all_centroids(
    spark, monkeypatch
):
    probe_counts = []
    original_route = RoutedCentroids.route
    monkeypatch.setattr(
        RoutedCentroids,
        "route",
        lambda *args: probe_counts.append(args[-1]) or original_route(*args),
    )
    monkeypatch.setattr(vector_index, "FIRST_REGIONS", 1)
    monkeypatch.setattr(vector_index, "AUDITED", 1_000)
    matrix = random_unit_vectors(3_000, 0)
    matrix[:1_000] = matrix[0]
    members = rows(
        vector_index.build(make_vectors(spark, matrix)).members,
        "ref_id",
        "cell",
        "centre_similarity",
    )

    cell_ids, labels = np.unique([cell for _, cell, _ in members], return_inverse=True)
    similarities = (
        matrix
        @ unit(
            np.array(
                [matrix[labels == cell].sum(axis=0) for cell in range(len(cell_ids))]
            )
        ).T
    )
    assert similarities[np.arange(len(matrix)), labels] == pytest.approx(
        [similarity for *_, similarity in members]
    )
    assert np.mean(similarities.argmax(axis=1) == labels) >= 0.9
    assert len(set(labels[:1_000])) == 1
    assert probe_counts == sorted(probe_counts) and probe_counts[0] < probe_counts[-1]
