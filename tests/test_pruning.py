"""Tests for exact vector search that prunes index cells using an angular bound."""

import numpy as np

from econlake.operators import pruning, search
from econlake.operators.vector_table import CHUNK_REF_TYPE
from econlake.plans.indexes import StoredVectorIndex
from tests.support import rows, vector
from tests.test_search import make_vector_df, make_searches


def test_similarity_upper_bound_is_valid_and_tight():
    points = np.random.default_rng(0).standard_normal((3, 20_000, 3))
    query, centroid, member = points / np.linalg.norm(points, axis=2, keepdims=True)
    bounds = pruning.compute_similarity_upper_bounds(
        (query * centroid).sum(axis=1), (member * centroid).sum(axis=1)
    )
    assert -1e-12 < (bounds - (query * member).sum(axis=1)).min() < 1e-6


def test_pruned_search_skips_most_cells_and_matches_full_scan_before_and_after_update(
    spark, lake
):
    rng = np.random.default_rng(1)
    cluster_means = 6 * rng.standard_normal((12, 24))
    points = np.rint(
        cluster_means[np.arange(300) % 12] + rng.standard_normal((300, 24))
    )
    points[:90:3] = points[0]
    # Two vectors in distant cells that tie for the top rank in the last query.
    tied_vectors = {"a": -cluster_means[1], "z": -cluster_means[2]}
    embeddings = {f"v{n * 7 % 300:03}": row for n, row in enumerate(points)}
    bisector = sum(row / np.linalg.norm(row) for row in tied_vectors.values())
    embeddings, tied_vectors = (
        {ref_id: np.array(vector(*row)) for ref_id, row in vectors.items()}
        for vectors in (embeddings, tied_vectors)
    )

    index = StoredVectorIndex(lake, "chunks")
    num_cells = index.build(make_vector_df(spark, embeddings)).centres.count()
    requests = [
        {"embedding": vector(*row), "max_hits": 1 + n}
        for n, row in enumerate(points[:12] + 0.25)
    ]
    searches_df = make_searches(
        spark, *requests, {"embedding": vector(*bisector), "max_hits": 1}
    ).valid
    assert rows(index.search_exactly(CHUNK_REF_TYPE, searches_df)) == rows(
        search.find_nearest_chunks(searches_df, make_vector_df(spark, embeddings))
    )
    cells_read_per_query = [
        len(cell_ids) for _, cell_ids in rows(lake.side_output("cells_read").read())
    ]
    assert (
        len(cells_read_per_query) == 13
        and sum(cells_read_per_query) < 13 * num_cells / 2
    )

    updated_index = index.update(make_vector_df(spark, tied_vectors))
    hits_df, _ = pruning.search(
        updated_index,
        CHUNK_REF_TYPE,
        search.to_knn_queries(searches_df),
        12,
        first_probes=1,
        broadcast_limit=0,
    )
    expected = rows(
        search.find_nearest_chunks(
            searches_df, make_vector_df(spark, embeddings | tied_vectors)
        )
    )
    assert rows(hits_df) == expected
    assert expected[-1][2] == "a"
