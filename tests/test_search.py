import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit

from econlake import schemas
from econlake.operators import lexical, neighbors, search, vector_index
from econlake.operators.centres import Centroids, compute_centroids
from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.plans.indexes import StoredVectorIndex
from tests.support import frame, check_hits_and_get_recall, physical_plan, rows, vector

VECTOR_SCHEMA = "ref_type string, ref_id string, embedding array<float>"


def make_searches(spark, *searches: dict):
    defaults = {"q": "text", "embedding": vector(1)}
    return search.validate_searches(
        frame(
            spark,
            schemas.SEARCH_REQUESTS,
            [
                defaults | {"query_id": n} | overrides
                for n, overrides in enumerate(searches)
            ],
        )
    )


def random_vectors(count: int, copies: int = 0, seed: int = 0) -> dict[str, np.ndarray]:
    """Return unclustered random vectors keyed by ID. The first `copies` vectors share the same direction."""
    matrix = np.random.default_rng(seed).standard_normal((count, 16)).astype(np.float32)
    matrix[:copies] = matrix[0] * 2.0 ** (np.arange(copies) % 3)[:, None]
    return {f"v{n * 7 % count:04d}": row for n, row in enumerate(matrix)}


def make_vector_df(spark, vectors: dict, ref_type: str = CHUNK_REF_TYPE):
    vector_rows = [(ref_type, ref_id, row.tolist()) for ref_id, row in vectors.items()]
    return frame(spark, VECTOR_SCHEMA, vector_rows).repartition(5)


def directions(vectors: dict) -> dict:
    return {
        ref_id: row.astype(float) / np.linalg.norm(row.astype(float))
        for ref_id, row in vectors.items()
    }


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    "first_wave, growth", [(1, 4), (100, 16)], ids=["in three waves", "at once"]
)
def test_substring_search_matches_brute_force(spark, monkeypatch, first_wave, growth):
    monkeypatch.setattr(lexical, "FIRST_WAVE", first_wave)
    monkeypatch.setattr(lexical, "WAVE_GROWTH", growth)
    rng = random.Random(3)
    alphabet = "aaabbB \n%_\\.*([$é𝛽"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(120)
    ] + [None] * 20
    catalog = [(f"I{n:03}", rng.choice(texts), rng.choice(texts)) for n in range(100)]
    patterns = {"", "%", "_" * 39, "absent everywhere", "\\", "\\e", "a%" * 30 + "z"}
    for text in filter(None, texts):
        start = rng.randrange(len(text))
        patterns.add(text[start : start + rng.randint(1, 24)].lower())

    expected = []
    for pattern in sorted(patterns):
        regex = re.compile(
            "".join(
                {"%": ".*?", "_": "."}.get(char) or re.escape(char) for char in pattern
            ),
            re.S,
        )
        codes = [
            code
            for code, *fields in catalog
            if any(
                field is not None and regex.search(field.lower()) for field in fields
            )
        ]
        expected += [(pattern, rank, code) for rank, code in enumerate(codes[:7], 1)]
    patterns_df = frame(
        spark, "pattern string", [(pattern,) for pattern in [*patterns, "%", None]]
    )
    hits_df = lexical.match_patterns(
        patterns_df,
        frame(
            spark,
            "indicator_code string, indicator_name string, description string",
            catalog,
        ),
        7,
    )
    assert rows(hits_df, "pattern", "rank", "indicator_code") == expected


def test_broad_pattern_candidate_pairs_scale_with_pattern_count_not_catalog_size(
    spark, monkeypatch
):
    pair_counts = []
    original_matching = lexical._matching

    def matching_spy(candidates, indicators):
        pair_counts[-1] += candidates.count()
        return original_matching(candidates, indicators)

    monkeypatch.setattr(lexical, "_matching", matching_spy)
    rng, alphabet = random.Random(0), "abcdefgh"
    broad_patterns = ["%".join(chars) for chars in product(alphabet, repeat=3)]
    for scale in (1, 8):
        names = ["".join(rng.choices(alphabet, k=40)) for _ in range(300 * scale)]
        catalog = [
            {"indicator_code": f"I{n}", "indicator_name": name}
            for n, name in enumerate(names)
        ]
        patterns_df = frame(
            spark,
            "pattern string",
            [(pattern,) for pattern in rng.sample(broad_patterns, 50 * scale)],
        )
        pair_counts.append(0)
        hits_df = lexical.match_patterns(
            patterns_df, frame(spark, schemas.INDICATOR_CATALOG, catalog), 20
        )
        assert hits_df.count() == 1_000 * scale
    assert pair_counts[1] <= 10 * pair_counts[0]


def test_substring_search_does_not_truncate_long_texts(spark):
    catalog_df = frame(
        spark,
        schemas.INDICATOR_CATALOG,
        [{"indicator_code": "A", "description": "ab" * 100_000 + " the end"}],
    )
    patterns = [
        "b the end",
        "ab" * 5_000 + " the",
        "ab" * 5_000 + "b",
        "a%" * 40 + "b_a%z",
        "a%" * 40 + "end%ab",
    ]
    hits_df = lexical.match_patterns(
        frame(spark, "pattern string", [(pattern,) for pattern in patterns]),
        catalog_df,
        1,
    )
    assert rows(hits_df, "pattern") == sorted((pattern,) for pattern in patterns[:2])


@pytest.mark.parametrize(
    "strategy",
    [{}, {"broadcast_limit": 10, "tile_rows": 16}],
    ids=["broadcast", "tiles"],
)
def test_knn_is_exact_with_many_duplicate_vectors(spark, small_batches, strategy):
    embeddings = random_vectors(150, copies=50)
    query_vectors = dict(list(embeddings.items())[40:80])
    k_by_query = {query_id: 1 + n % 12 for n, query_id in enumerate(query_vectors)}
    queries_df = frame(
        spark,
        "query_id string, k int, embedding array<float>",
        [
            (query_id, k_by_query[query_id], query_vectors[query_id].tolist())
            for query_id in query_vectors
        ],
    )
    hits_df = neighbors.nearest(
        queries_df,
        make_vector_df(spark, embeddings).withColumnRenamed("ref_id", "item_id"),
        12,
        **strategy,
    )

    expected, corpus = [], directions(embeddings)
    for query_id in sorted(query_vectors):
        top_k = sorted(
            (-round(float(row @ corpus[query_id]), 6), item_id)
            for item_id, row in corpus.items()
        )[: k_by_query[query_id]]
        expected += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(top_k, 1)
        ]
    assert rows(hits_df) == expected
    assert "NestedLoopJoin" not in physical_plan(hits_df)


def test_compute_centroids_handles_groups_spanning_arrow_batches(spark, small_batches):
    embeddings = random_vectors(200)
    grouped_df = make_vector_df(spark, embeddings).withColumn(
        "kind", greatest("ref_id", lit("v0150"))
    )
    centroids = rows(compute_centroids(grouped_df, ["ref_type", "kind"]))
    unit_vectors = directions(embeddings)
    assert [member_count for _, _, member_count, _ in centroids] == [151] + [1] * 49
    for _, kind, _, centroid in centroids:
        assert centroid == pytest.approx(
            np.mean(
                [
                    row
                    for ref_id, row in unit_vectors.items()
                    if max(ref_id, "v0150") == kind
                ],
                axis=0,
            )
        )


def test_broadcast_and_tiled_centroid_assignment_match(spark):
    vectors_df = make_vector_df(spark, random_vectors(60)).union(
        make_vector_df(spark, random_vectors(5), "other")
    )
    centroids_df = make_vector_df(spark, random_vectors(9, seed=1)).withColumns(
        {"cell": col("ref_id"), "members": lit(1)}
    )
    broadcast, tiled = (
        rows(
            Centroids(centroids_df, limit).assign(vectors_df),
            "ref_type",
            "ref_id",
            "cell",
        )
        for limit in (9, 8)
    )
    assert broadcast == tiled
    assert {cell for ref_type, _, cell in tiled if ref_type == "other"} == {None}


def test_broadcast_and_tiled_probing_select_same_cells_on_near_ties(spark):
    base_vectors = random_vectors(30, seed=1).values()
    near_duplicates = [
        row * np.r_[1 + epsilon, np.ones(15)]
        for row in base_vectors
        for epsilon in (0, 1e-7)
    ]
    centroids_df = frame(
        spark,
        schemas.INDEX_CENTROIDS,
        [
            (CHUNK_REF_TYPE, n, n % 5 * 9, row.tolist())
            for n, row in enumerate(near_duplicates)
        ],
    )
    vectors_df = make_vector_df(spark, random_vectors(60))
    broadcast, tiled = (
        rows(Centroids(centroids_df, limit).probe(vectors_df, 2, 50), "ref_id", "cells")
        for limit in (60, 1)
    )
    assert broadcast == tiled
    for _, cells in tiled:
        cell_sizes = [cell % 5 * 9 for cell in cells]
        assert all(cell_sizes) and sum(cell_sizes[:-1]) < 50 <= sum(cell_sizes)


def test_clustering_iterates_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "SETTLED_SHARE", 1.0)
    index = vector_index.build(make_vector_df(spark, random_vectors(60)))
    reassigned = rows(
        Centroids(index.centres).assign(index.members, "nearest"), "cell", "nearest"
    )
    assert all(cell == nearest for cell, nearest in reassigned)


def test_centroids_are_fitted_on_sample_before_full_assignment(spark, monkeypatch):
    input_sizes = []
    original_fit = vector_index._settled
    monkeypatch.setattr(vector_index, "SAMPLED_PER_CELL", 5)
    monkeypatch.setattr(
        vector_index,
        "_settled",
        lambda *args: input_sizes.append(args[0].count()) or original_fit(*args),
    )
    embeddings = random_vectors(400, copies=300)
    assignments = dict(
        rows(
            vector_index.build(make_vector_df(spark, embeddings)).members,
            "ref_id",
            "cell",
        )
    )
    assert input_sizes[0] < 150 and input_sizes[1:] == [400]
    assert (
        set(assignments) == set(embeddings)
        and 10 <= len(set(assignments.values())) <= 40
    )


def test_duplicate_vectors_share_a_cell_without_collapsing_cell_count(spark):
    embeddings = random_vectors(400, copies=300)
    vectors_df = make_vector_df(spark, embeddings).union(
        make_vector_df(spark, random_vectors(9, copies=9), "alike")
    )
    assignments = {
        (ref_type, ref_id): cell
        for ref_type, ref_id, cell in rows(
            vector_index.build(vectors_df).members, "ref_type", "ref_id", "cell"
        )
    }
    assert (
        len({assignments[CHUNK_REF_TYPE, ref_id] for ref_id in list(embeddings)[:300]})
        == 1
    )
    assert (
        10 <= len({assignments[CHUNK_REF_TYPE, ref_id] for ref_id in embeddings}) <= 40
    )
    assert {
        cell for (ref_type, _), cell in assignments.items() if ref_type == "alike"
    } == {0}


def test_broadcast_and_tiled_index_builds_produce_same_cells(spark):
    cluster_offsets = 20 * np.eye(16, dtype=np.float32)
    vectors_df = make_vector_df(
        spark,
        {
            ref_id: row + cluster_offsets[n % 3]
            for n, (ref_id, row) in enumerate(random_vectors(16).items())
        },
    )
    broadcast, tiled = (
        rows(vector_index.build(vectors_df, limit).members, "ref_id", "cell")
        for limit in (4, 1)
    )
    assert broadcast == tiled


def test_stored_index_is_reused_and_scans_only_probed_partitions(spark, lake):
    embeddings = {
        ref_id: np.array(vector(*row)) for ref_id, row in random_vectors(900).items()
    }
    StoredVectorIndex(lake, "chunks").build(make_vector_df(spark, embeddings))
    searches_df = make_searches(
        spark, {"embedding": embeddings["v0007"].tolist(), "max_hits": 1}
    ).valid
    hits_df = StoredVectorIndex(lake, "chunks").search(
        CHUNK_REF_TYPE, searches_df, probes=1
    )
    assert rows(hits_df) == [(0, 1, "v0007", 1.0)]
    assert re.search(
        r"PartitionFilters: .*cell#\d+ IN \(\d+(,\d+){,5}\)", physical_plan(hits_df)
    )
    with pytest.raises(ValueError, match="not tuned"):
        StoredVectorIndex(lake, "chunks").search(CHUNK_REF_TYPE, searches_df)


def test_stored_index_round_trips_arbitrary_ref_types(spark, lake):
    ref_types = ["", "007", "a/b=c", "x" * 500]
    vectors_df = frame(
        spark, VECTOR_SCHEMA, [(ref_type, "id", vector(1)) for ref_type in ref_types]
    )
    assert rows(
        StoredVectorIndex(lake, "mixed").build(vectors_df).members, "ref_type"
    ) == [(ref_type,) for ref_type in ref_types]


def test_find_similar_items_meets_recall_target_on_unclustered_data(spark):
    embeddings = random_vectors(600, copies=200)
    hits_df = vector_index.find_similar_items(make_vector_df(spark, embeddings), 10)
    corpus = directions(embeddings)
    assert (
        check_hits_and_get_recall(
            hits_df, corpus, dict.fromkeys(corpus, 10), corpus, exclude_self=True
        )
        >= 0.9
    )


def test_search_returns_no_hits_without_queries_or_candidates(spark, lake):
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    index = StoredVectorIndex(lake, "empty")
    index.build(empty_df, tune_for=[CHUNK_REF_TYPE])
    assert rows(index.search(CHUNK_REF_TYPE, make_searches(spark, {}).valid)) == []
    assert (
        rows(
            search.find_nearest_chunks(
                make_searches(spark).valid, make_vector_df(spark, random_vectors(3))
            )
        )
        == []
    )
    assert (
        rows(
            vector_index.find_similar_items(
                make_vector_df(spark, random_vectors(1)), 10
            )
        )
        == []
    )


def test_invalid_search_requests_are_rejected(spark):
    searches = [
        {"q": " "},
        {"q": "𝛽" * 500},
        {"q": "a" * 501},
        {"q": None},
        {"max_hits": 0},
        {"max_hits": 51},
        {"embedding": vector()},
    ]
    assert rows(make_searches(spark, *searches).rejected, "query_id", "reason") == [
        (2, "bad_query"),
        (3, "bad_query"),
        (4, "bad_max_hits"),
        (5, "bad_max_hits"),
        (6, "no_embedding"),
    ]


def test_hybrid_search_ranks_semantic_hits_first_and_deduplicates_codes(spark):
    catalog_df = frame(
        spark,
        schemas.INDICATOR_CATALOG,
        [{"indicator_code": code, "description": "a TEXT"} for code in "ABCD"],
    )
    embeddings = {
        "A": vector(),
        "C": vector(-1),
        "D": vector(3, 4),
        "ORPHAN": vector(1),
    }
    vectors_df = frame(
        spark,
        VECTOR_SCHEMA,
        [(INDICATOR_REF_TYPE, *item) for item in embeddings.items()]
        + [(CHUNK_REF_TYPE, "B", vector(1))],
    )
    hits_df = search.hybrid(
        make_searches(spark, {"max_hits": 3}).valid, vectors_df, catalog_df
    )
    assert rows(
        hits_df, "rank", "indicator_code", "description", "similarity", "source"
    ) == [
        (1, "D", None, 0.6, "semantic"),
        (2, "C", None, -1.0, "semantic"),
        (3, "A", "a TEXT", None, "lexical"),
    ]


def test_unified_search_returns_one_hit_per_report(spark, small_batches):
    embeddings = {f"long_{n}": vector(100, n) for n in range(40)} | {
        "short_0": vector(3, 4),
        "stray_0": vector(1),
    }
    vectors_df = frame(
        spark,
        VECTOR_SCHEMA,
        [(CHUNK_REF_TYPE, *item) for item in embeddings.items()]
        + [(INDICATOR_REF_TYPE, "A", vector(3, 4))],
    )
    chunks_df = frame(
        spark,
        schemas.CHUNKS,
        [
            {"chunk_id": chunk_id, "doc_id": chunk_id.split("_")[0]}
            for chunk_id in embeddings
        ],
    )
    reports_df = frame(
        spark, "doc_id string, title string", [("long", "L"), ("short", None)]
    )
    catalog_df = frame(spark, schemas.INDICATOR_CATALOG, [{"indicator_code": "A"}])
    searches_df = make_searches(
        spark,
        {"max_hits": 3},
        {"search_type": "indicators"},
        {"search_type": "pictures"},
    ).valid
    hits_df = search.unified(searches_df, vectors_df, catalog_df, chunks_df, reports_df)
    assert rows(hits_df, "query_id", "rank", "hit_id", "similarity") == [
        (0, 1, "long", 1.0),
        (0, 2, "short", 0.6),
        (0, 3, "A", 0.6),
        (1, 1, "A", 0.6),
    ]


def test_report_vectors_exclude_reports_with_zero_mean_embedding(spark):
    embeddings = {
        "a_0": vector(1, 2),
        "a_1": vector(-3, -6),
        "b_0": vector(5),
        "b_1": vector(0, 1),
        "b_2": vector(),
    }
    vectors_df = frame(
        spark, VECTOR_SCHEMA, [(CHUNK_REF_TYPE, *item) for item in embeddings.items()]
    )
    chunks_df = frame(
        spark,
        schemas.CHUNKS,
        [
            {"chunk_id": chunk_id, "doc_id": chunk_id[0]}
            for chunk_id in [*embeddings, "b_0"]
        ],
    )
    assert rows(search.report_vectors(vectors_df, chunks_df)) == [
        ("b", vector(0.5, 0.5))
    ]
