"""Test approximate and predictive queries against exact results and held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import median

import numpy as np
import pyarrow.compute as pc
import pytest

from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.queries import (
    analytics,
    audits,
    audits_sql,
    embeddings,
    embeddings_sql,
    questions_sql,
    search,
    search_sql,
)
from econlake.queries.common_sql import IS_SEARCHABLE_EMBEDDING
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    check_hits_and_get_recall,
    rows,
    run_sql,
    unit_vectors,
    write_inputs,
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables with six embedding clusters, duplicates, orphans, zero vectors, label noise and outliers."""
    rng = np.random.default_rng(5)
    cluster_centers = rng.standard_normal((6, 768))

    def make_embedding(index: int) -> list[float]:
        scale = 0 if index % 41 == 40 else 10.0 ** (index % 5 - 2)
        noise = 0 if index % 7 == 0 else rng.standard_normal(768)
        return ((cluster_centers[index % 6] + noise) * scale).tolist()

    def make_category(index: int) -> str | None:
        return {0: None, 1: "", 2: "subject 0"}.get(index % 17, f"subject {index % 6}")

    def make_observation(series: int, year: int) -> dict:
        value = (1 + series % 9 / 100) ** (year - 2000) * rng.normal(100, 1)
        value = rng.choice(
            [value, None, 0.0, -value, 1000 * value], p=[0.92, 0.02, 0.02, 0.02, 0.02]
        )
        code = f"I{series // 3}" if series else None
        country = ["AAA", " bbb ", "CCC"][series % 3] if series > 1 else ""
        return {
            "country_code": country,
            "indicator_code": code,
            "year": year,
            "value": value,
            "ingested_at": at(1),
        }

    observations = [
        make_observation(series, year)
        for series in range(600)
        for year in range(2000, 2014)
        if year != 2005
    ]
    return {
        "country_catalog": [{"country_code": code} for code in ("AAA", "BBB", "CCC")],
        "indicator_catalog": [
            {"indicator_code": f"I{n}", "category": make_category(n)}
            for n in range(220)
        ],
        "bronze_observations": observations + observations[40:50] * 400,
        "bronze_chunks": [
            {"chunk_id": f"C{n}", "doc_id": ["", None, *map(str, range(46))][n % 48]}
            for n in range(90)
        ]
        * 2,
        "vector_store": [
            {
                "ref_type": ref_type,
                "ref_id": f"{prefix}{n}",
                "embedding": make_embedding(n),
            }
            for ref_type, prefix, count in (
                (INDICATOR_REF_TYPE, "I", 230),
                (CHUNK_REF_TYPE, "C", 100),
            )
            for n in range(3, count)
        ],
        "search_requests": [
            {
                "query_id": n,
                "q": "text",
                "max_hits": [None, 1, 50, 51][n % 4],
                "embedding": make_embedding(n),
            }
            for n in range(42)
        ],
    }


@pytest.fixture(scope="module", params=["odd rows", "sf0.001", "sf0.1"])
def folder(request, tmp_path_factory):
    if request.param != "odd rows":
        return data_dir(request.param)
    return write_inputs(tmp_path_factory.mktemp("tables"), **make_edge_case_tables())


@pytest.mark.parametrize(
    "query, candidates",
    [
        (search.approx_semantic_search, search_sql.INDICATOR_VECTORS),
        (search.approx_chunk_search, search_sql.CHUNK_VECTORS),
    ],
    ids=["indicators", "chunks"],
)
def test_approximate_search_meets_recall_target(spark, folder, query, candidates):
    searches = run_sql(
        folder, f"FROM ({search_sql.VALID_SEARCHES}) WHERE {IS_SEARCHABLE_EMBEDDING}"
    )
    corpus = unit_vectors(run_sql(folder, candidates), "ref_id", "vector")
    max_hits = dict(rows(searches, "query_id", "max_hits"))
    assert (
        check_hits_and_get_recall(
            query(spark, folder),
            unit_vectors(searches, "query_id", "embedding"),
            max_hits,
            corpus,
        )
        >= 0.9
    )


def test_probing_all_cells_matches_exact_search(spark):
    folder = data_dir("sf0.01")
    hits = search.approx_chunk_search(spark, folder, probes=1_000)
    assert_same_rows(hits.toArrow(), run_sql(folder, search_sql.NEAREST_CHUNKS))


def test_recall_report_shows_partial_recall_with_single_probe(spark):
    report = rows(
        search.approx_search_recall(spark, data_dir("sf0.01"), probes=1),
        "hits",
        "good_hits",
        "recall",
    )
    assert all(recall == good_hits / hits for hits, good_hits, recall in report)
    assert (
        0
        < sum(good_hits for _, good_hits, _ in report)
        < sum(hits for hits, _, _ in report)
    )


@pytest.mark.parametrize(
    "query, candidates",
    [
        (search.similar_indicators, search_sql.INDICATOR_VECTORS),
        (search.similar_reports, search_sql.REPORT_VECTORS),
    ],
    ids=["indicators", "reports"],
)
def test_similar_items_meet_recall_target(spark, folder, query, candidates):
    corpus = unit_vectors(run_sql(folder, candidates), "ref_id", "vector")
    assert (
        check_hits_and_get_recall(
            query(spark, folder),
            corpus,
            dict.fromkeys(corpus, 10),
            corpus,
            exclude_self=True,
        )
        >= 0.9
    )


@pytest.mark.parametrize("folder", ["sf0.01"], indirect=True)
def test_maintained_index_finds_upserted_vectors(spark, folder):
    hits = search.maintain_vector_index(spark, folder).toArrow()
    searches = run_sql(
        folder, f"FROM ({search_sql.VALID_SEARCHES}) WHERE {IS_SEARCHABLE_EMBEDDING}"
    )
    queries = unit_vectors(searches, "query_id", "embedding")
    max_hits = dict(rows(searches, "query_id", "max_hits"))
    for ref_type in (INDICATOR_REF_TYPE, CHUNK_REF_TYPE):
        merged = run_sql(
            folder,
            f"FROM ({embeddings_sql.UPSERTED_VECTORS}) WHERE {IS_SEARCHABLE_EMBEDDING}",
        )
        merged = merged.filter(pc.field("ref_type") == ref_type)
        corpus, actions = unit_vectors(merged, "ref_id", "embedding"), dict(
            rows(merged, "ref_id", "action")
        )
        type_hits = hits.filter(pc.field("ref_type") == ref_type)
        assert (
            check_hits_and_get_recall(
                type_hits.select(["query_id", "rank", "ref_id", "similarity"]),
                queries,
                max_hits,
                corpus,
            )
            >= 0.9
        )
        assert all(
            is_fresh == (actions[ref_id] != "kept")
            for ref_id, is_fresh in rows(type_hits, "ref_id", "fresh")
        )
        expected_fresh_hits = {
            (query_id, ref_id)
            for query_id, query_vector in queries.items()
            for ref_id in sorted(
                corpus,
                key=lambda ref_id: (-round(corpus[ref_id] @ query_vector, 6), ref_id),
            )[: max_hits[query_id]]
            if actions[ref_id] != "kept"
        }
        assert (
            len(expected_fresh_hits & set(rows(type_hits, "query_id", "ref_id")))
            >= 0.8 * len(expected_fresh_hits)
            > 0
        )


@pytest.mark.parametrize("folder", ["sf0.01"], indirect=True)
def test_lookup_returns_nearest_neighbors_of_requested_items(spark, folder):
    hits = search.lookup_similar_items(spark, folder).toArrow()
    requested_codes_sql = "SELECT code FROM serving_requests WHERE endpoint = 'indicator' AND code IS NOT NULL"
    cited_docs_sql = (
        f"SELECT ref FROM ({questions_sql.AUDITED_CITATIONS}) WHERE kind = 'DOC'"
    )
    sql_by_type = {
        "indicator": (requested_codes_sql, search_sql.INDICATOR_VECTORS),
        "document": (cited_docs_sql, search_sql.REPORT_VECTORS),
    }
    for item_type, (items_sql, candidates_sql) in sql_by_type.items():
        corpus = unit_vectors(run_sql(folder, candidates_sql), "ref_id", "vector")
        requested_ids = {item for (item,) in rows(run_sql(folder, items_sql))}
        type_hits = hits.filter(pc.field("item_type") == item_type).drop_columns(
            "item_type"
        )
        expected_unmatched = [
            (item, 0, None, None) for item in sorted(requested_ids - set(corpus))
        ]
        assert rows(type_hits.filter(pc.field("rank") == 0)) == expected_unmatched
        queries = {item: corpus[item] for item in requested_ids & set(corpus)}
        ranked_hits = type_hits.filter(pc.field("rank") > 0)
        assert (
            check_hits_and_get_recall(
                ranked_hits,
                queries,
                dict.fromkeys(queries, 20),
                corpus,
                exclude_self=True,
            )
            >= 0.9
        )


def test_index_clustering_converges_with_expected_cell_count(spark, folder):
    assignments = rows(search.build_vector_index(spark, folder))
    searchable = run_sql(
        folder,
        f"SELECT ref_type, ref_id FROM vector_store WHERE {IS_SEARCHABLE_EMBEDDING}",
    )
    assert [assignment[:2] for assignment in assignments] == rows(searchable)
    for ref_type in {assignment[0] for assignment in assignments}:
        stored = run_sql(
            folder,
            f"FROM vector_store WHERE ref_type = '{ref_type}' AND {IS_SEARCHABLE_EMBEDDING}",
        )
        vectors_by_id = unit_vectors(stored, "ref_id", "embedding")
        _, ids, cells, reported_similarities = zip(
            *(assignment for assignment in assignments if assignment[0] == ref_type)
        )
        vectors, (cell_ids, labels) = np.array(
            [vectors_by_id[ref_id] for ref_id in ids]
        ), np.unique(cells, return_inverse=True)
        centroids = np.array(
            [vectors[labels == cell].mean(axis=0) for cell in range(len(cell_ids))]
        )
        similarities = (
            vectors @ (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).T
        )
        assert math.sqrt(len(ids)) / 2 <= len(cell_ids) <= 2 * math.sqrt(len(ids))
        assert similarities[np.arange(len(ids)), labels] == pytest.approx(
            reported_similarities, abs=1e-9
        )
        assert (
            np.mean(similarities.max(axis=1) <= np.array(reported_similarities) + 0.001)
            >= 0.9
        )


def test_distinct_estimates_are_within_five_percent(spark, folder):
    exact = rows(run_sql(folder, audits_sql.EXACT_DISTINCT_COUNTS))
    for estimate, expected in zip(
        rows(audits.approx_bronze_profile(spark, folder)), exact, strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = rows(run_sql(folder, audits_sql.SORTED_VALUES))
    for estimate, (code, values) in zip(
        rows(audits.approx_value_quantiles(spark, folder)), exact, strict=True
    ):
        assert (*estimate[:3], estimate[6]) == (
            code,
            len(values),
            values[0],
            values[-1],
        )
        for quantile, value in zip((0.01, 0.5, 0.99), estimate[3:6]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 1 + 0.005 * len(values)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


@pytest.mark.parametrize("folder", ["odd rows", "sf0.01"], indirect=True)
def test_classifier_beats_majority_class_baseline_on_holdout(spark, folder):
    result = rows(
        embeddings.classify_indicators(spark, folder), "split", "category", "predicted"
    )
    train_counts = Counter(
        category for split, category, _ in result if split == "train"
    )
    test_rows = [
        (category, predicted)
        for split, category, predicted in result
        if split == "test"
    ]
    accuracy = np.mean([category == predicted for category, predicted in test_rows])
    baseline = np.mean(
        [category == train_counts.most_common(1)[0][0] for category, _ in test_rows]
    )
    assert len(test_rows) >= 30
    assert accuracy >= baseline + 0.3
    assert {predicted for _, _, predicted in result} <= set(train_counts)


@pytest.mark.parametrize("folder", ["odd rows", "sf0.01"], indirect=True)
def test_forecasts_beat_naive_last_value_baseline(spark, folder):
    result = rows(
        analytics.forecast_series(spark, folder),
        "actual",
        "baseline",
        "predicted",
        "forecast",
    )
    baseline_error, model_error = (
        median(abs(row[col_index] / row[0] - 1) for row in result if row[0])
        for col_index in (1, 2)
    )
    assert len(result) >= 500
    assert model_error < baseline_error
    assert np.isfinite(result).all()
