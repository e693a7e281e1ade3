"""Test the built-in corpus queries and the pipeline against the provided datasets."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from econlake.llm import queries, queries_sql
from econlake.session import materialize
from tests.llm.corpora import (
    PYTHON_NODES,
    first_ids,
    brute_force_similar_pairs,
    brute_force_knn,
    build_shingles,
    split_words,
)
from tests.support import assert_same_rows, data_dir, physical_plan, rows, run_sql

DATASET = "sf0.01"

EXPECTED_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_leaks: queries_sql.CONTAINED_ITEMS,
    queries.quality_verdicts: queries_sql.BASE_QUALITY_COUNTS,
    queries.hard_negative_triplets: queries_sql.HARD_NEGATIVE_TRIPLETS,
}
NATIVE_QUERIES = (
    queries.balanced_shards,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.quality_verdicts,
)


def read_input_rows(name: str, *columns: str) -> list[tuple]:
    return rows(pq.read_table(f"{data_dir(DATASET)}/{name}.parquet"), *columns)


@pytest.fixture(scope="module")
def outcomes(spark):
    """Map each query to its result and physical plan. Queries run concurrently because a single one leaves most cores idle."""

    def run_query(query):
        result = query(spark, data_dir(DATASET))
        return result.toArrow(), physical_plan(result)

    other_queries = (
        queries.pages_without_boilerplate,
        queries.main_texts,
        queries.quality_scores,
    )
    all_queries = list(dict.fromkeys([*EXPECTED_SQL, *NATIVE_QUERIES, *other_queries]))
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(all_queries, pool.map(run_query, all_queries)))


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query):
    ctes = ", ".join(
        f"{name} AS (FROM '{data_dir(DATASET)}/{name}.parquet')"
        for name in ("benchmark", "embeddings")
    )
    assert_same_rows(
        outcomes[query][0],
        run_sql(data_dir(DATASET), f"WITH {ctes} FROM ({EXPECTED_SQL[query]})"),
    )


def test_nearest_embeddings_recall_is_at_least_90_percent(spark):
    vectors = rows(
        pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = brute_force_knn(vectors, lambda vec_id: vec_id % 100 == 0)
    actual = rows(queries.nearest_embeddings(spark, data_dir("sf0.1")))
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


def test_plans_avoid_cross_joins_and_native_queries_avoid_python_udfs(outcomes):
    assert not any(
        re.search("CartesianProduct|NestedLoopJoin", plan)
        for _, plan in outcomes.values()
    )
    assert not any(PYTHON_NODES.search(outcomes[query][1]) for query in NATIVE_QUERIES)


def test_quality_rules_agree_with_labels(outcomes):
    labels = dict(read_input_rows("labels", "doc_id", "quality"))
    verdicts = rows(
        outcomes[queries.quality_verdicts][0], "doc_id", "base_failed", "kept"
    )
    matches = [
        kept == labels[doc_id]
        for doc_id, failed, kept in verdicts
        if doc_id in labels and not failed
    ]
    assert np.mean(matches) >= 0.99
    assert not any(failed and kept for _, failed, kept in verdicts)


def test_quality_scores_predict_held_out_labels(outcomes):
    labels = dict(read_input_rows("labels", "doc_id", "quality"))
    scored = rows(outcomes[queries.quality_scores][0])
    assert [row[:2] for row in scored] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0)
        for (n,) in read_input_rows("documents", "doc_id")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(np.array(predictions) == label) >= 0.9


def test_shards_contain_all_documents_and_are_balanced(outcomes):
    sharded = outcomes[queries.balanced_shards][0]
    encoded_texts = [
        (doc_id, text.encode())
        for doc_id, text in read_input_rows("documents", "doc_id", "text")
    ]
    assert rows(sharded, "doc_id", "size", "text_crc32") == [
        (n, len(raw) + 1, zlib.crc32(raw)) for n, raw in encoded_texts
    ]
    sizes = sharded["size"].to_numpy()
    shards = sharded["shard"].to_numpy()
    assert np.abs(np.bincount(shards, sizes) - sizes.sum() / 16).max() <= sizes.max()
    assert rows(sharded, "shard", "slot") == [
        (n, slot) for n in range(16) for slot in range(sum(shards == n))
    ]


def test_source_mix_preserves_total_word_count(outcomes):
    mixed = outcomes[queries.source_mix][0]
    sizes = [
        (doc_id, len(split_words(text)))
        for doc_id, text in read_input_rows("documents", "doc_id", "text")
    ]
    assert rows(mixed, "doc_id", "size") == sizes
    assert sum(
        target for _, target in set(rows(mixed, "source", "target"))
    ) == pytest.approx(sum(dict(sizes).values()))
    assert sum(mixed["taken"].to_pylist()) == pytest.approx(
        sum(dict(sizes).values()), rel=0.02
    )
    by_source = mixed.group_by(["source", "target"]).aggregate([("taken", "sum")])
    for target, sampled_words in rows(by_source, "target", "taken_sum"):
        assert sampled_words == pytest.approx(target, rel=0.02)


def test_main_texts_match_article_content(outcomes):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, url, extract_article_text(page_html))
        for page_id, url, page_html in read_input_rows("pages")
    ]
    assert rows(outcomes[queries.main_texts][0], "page_id", "url", "text") == expected


def test_boilerplate_removal_drops_small_fraction_of_lines(outcomes):
    cleaned = outcomes[queries.pages_without_boilerplate][0]
    assert rows(cleaned, "page_id", "url") == read_input_rows("pages", "page_id", "url")
    for text, n_lines, n_dropped in rows(cleaned, "text", "n_lines", "n_dropped"):
        assert text.count("\n") + 1 == n_lines - n_dropped
    assert (
        0
        < sum(cleaned["n_dropped"].to_pylist())
        < sum(cleaned["n_lines"].to_pylist()) / 5
    )


def test_pipeline_applies_every_stage(spark, monkeypatch):
    stage_outputs = []

    def materialize_spy(stage_df, name):
        stage_outputs.append(materialize(stage_df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    sharded = corpus_pipeline.run(spark, data_dir(DATASET))
    assert [stage.columns for stage in stage_outputs[:-1]] == [
        ["doc_id", "text", "lang", "source", "n_chars"]
    ] * 4
    filtered, deduplicated, decontaminated = (
        dict(rows(stage, "doc_id", "text")) for stage in stage_outputs[:3]
    )
    assert (
        len(read_input_rows("documents"))
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
    )

    shingle_sets = {
        doc_id: build_shingles(split_words(text.encode().lower().decode()), 5)
        for doc_id, text in filtered.items()
    }
    assert set(deduplicated) == set(
        first_ids(shingle_sets, brute_force_similar_pairs(shingle_sets, 80)).values()
    )
    benchmark_items = [text for (text,) in read_input_rows("benchmark", "text")]
    assert set(decontaminated) == {
        doc_id
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in benchmark_items)
    }

    parts = (pq.read_table(path) for path in sorted(stage_outputs[3].inputFiles()))
    curriculum_ids = [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()]
    assert set(curriculum_ids) < set(decontaminated)
    assert 1 < max(Counter(curriculum_ids).values()) <= 3
    assert [
        doc_id for _, _, doc_id in rows(sharded, "shard", "slot", "doc_id")
    ] == curriculum_ids
