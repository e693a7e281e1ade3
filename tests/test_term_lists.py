"""Tests for the incremental BM25 index and its disjunctive (OR) search against a reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from econlake.operators import relevance
from econlake.plans.text_indexes import TermLists
from econlake.queries import corpus_sql, search, search_sql
from econlake.sources import files
from tests.support import data_dir, frame, rows, run_sql, write_inputs
from tests.test_relevance import stem_text

TEXTS = "item_id string, text string"
SEARCHES = "query_id long, q string"


def reference_hits(texts: list[tuple], queries: list[tuple], limit: int) -> list[tuple]:
    term_freqs, hits = defaultdict(Counter), []
    for item_id, text in set(texts):
        if item_id is not None:
            term_freqs[item_id].update(stem_text(text or ""))
    doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)
    doc_lengths = {item_id: terms.total() for item_id, terms in term_freqs.items()}
    avg_doc_length = sum(doc_lengths.values()) / len(term_freqs)
    for query_id, q in queries:
        scores = defaultdict(float)
        for term in set(stem_text(q)):
            idf = math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for item_id, terms in term_freqs.items():
                if tf := terms[term]:
                    length_norm = 1.2 * (
                        0.25 + 0.75 * doc_lengths[item_id] / avg_doc_length
                    )
                    scores[item_id] += idf * 2.2 * tf / (tf + length_norm)
        top_k = sorted(
            (-round(score, 6), item_id) for item_id, score in scores.items()
        )[:limit]
        hits += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(top_k, 1)
        ]
    return hits


def reference_chunk_hits(
    input_dir: str, chunks_relation: str
) -> tuple[list[tuple], dict[int, int]]:
    texts = rows(
        run_sql(
            input_dir,
            f"SELECT chunk_id, text FROM {chunks_relation} WHERE chunk_id <> ''",
        )
    )
    valid_queries = run_sql(input_dir, search_sql.VALID_SEARCHES)
    return reference_hits(texts, rows(valid_queries, "query_id", "q"), 50), dict(
        rows(valid_queries, "query_id", "max_hits")
    )


def test_search_prunes_common_terms_and_returns_exact_top_k_with_ties(
    spark, lake, large_cluster
):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(200)]
    zipf_weights = [1 / n for n in range(1, len(vocabulary) + 1)]
    text_pool = [
        " ".join(["the", *rng.choices(vocabulary, zipf_weights, k=rng.randint(0, 30))])
        for _ in range(200)
    ]
    texts = [(f"c{n:03}", rng.choice(text_pool)) for n in range(400)]
    queries = list(
        enumerate(
            " ".join(["the", *rng.sample(vocabulary, 3), "w0"]) for _ in range(30)
        )
    )
    queries += [(30, "the"), (31, "THE the"), (32, "unheard of"), (33, "?")]
    index = TermLists(lake, "drawn")
    index.update(frame(spark, TEXTS, texts))
    assert rows(index.search(frame(spark, SEARCHES, queries), 3)) == reference_hits(
        texts, queries, 3
    )
    scanned_terms = rows(
        lake.side_output("terms_walked").read().filter("walked"), "query_id", "term"
    )
    assert [query_id for query_id, term in scanned_terms if term == "the"] == [30, 31]


def test_incremental_update_stems_only_changed_items_and_matches_full_rebuild(
    spark, lake, monkeypatch
):
    unchanged = [
        ("a", "Wool exports rose"),
        ("a", "Wool exports rose"),
        ("n", None),
        ("e", ""),
        (None, "wool"),
    ]
    initial_texts = [
        *unchanged,
        ("b", "wool prices"),
        ("b", "tea prices"),
        ("c", "Exporting tea " * 5_000),
    ]
    updated_texts = [*unchanged, ("b", "tea prices"), ("d", "price of wool")]
    index = TermLists(lake, "trade")
    queries = [(1, "exported wool"), (2, "tea price")]
    queries_df = frame(spark, SEARCHES, queries)
    stemmed_dfs = []
    original_term_counts = relevance.term_counts
    index.update(frame(spark, TEXTS, initial_texts))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_marker", lambda *_: 1 / 0)
        index.update(frame(spark, TEXTS, [("x", "wool tea")]))
    monkeypatch.setattr(
        relevance,
        "term_counts",
        lambda df: stemmed_dfs.append(df) or original_term_counts(df),
    )
    assert rows(index.update(frame(spark, TEXTS, updated_texts))) == [
        ("b", "edited"),
        ("c", "deleted"),
        ("d", "inserted"),
    ]
    assert rows(index.update(frame(spark, TEXTS, updated_texts))) == []
    assert [rows(df, "item_id") for df in stemmed_dfs] == [[("b",), ("d",)]]
    assert rows(index.search(queries_df)) == reference_hits(updated_texts, queries, 50)

    index.compact()
    index.update(frame(spark, TEXTS, initial_texts))
    assert rows(index.search(queries_df)) == reference_hits(initial_texts, queries, 50)


def test_incremental_index_matches_reference_on_updated_chunks(spark):
    input_dir = data_dir("sf0.01")
    hits, max_hits = reference_chunk_hits(input_dir, f"({corpus_sql.REPLACED_CHUNKS})")
    actual = search.maintain_term_index(spark, input_dir).toArrow()
    assert rows(actual.drop_columns("change")) == [
        hit for hit in hits if hit[1] <= max_hits[hit[0]]
    ]
    assert set(actual["change"].to_pylist()) == {"kept", "inserted", "edited"}


def test_hybrid_chunk_search_matches_reference_reciprocal_rank_fusion(spark):
    input_dir, rankings, expected = (
        data_dir("sf0.01"),
        defaultdict(lambda: defaultdict(lambda: [None] * 4)),
        [],
    )
    bm25_hits, max_hits = reference_chunk_hits(input_dir, "bronze_chunks")
    vector_search_sql = f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, ref_id) AS rank,
           ref_id, similarity
    FROM ({search_sql.SIMILARITIES})
    WHERE ref_type = 'report_chunk' AND ref_id IN (SELECT chunk_id FROM bronze_chunks) QUALIFY rank <= 50
    """
    for offset, hits in (
        (0, bm25_hits),
        (2, rows(run_sql(input_dir, vector_search_sql))),
    ):
        for query_id, rank, chunk_id, score in hits:
            rankings[query_id][chunk_id][offset : offset + 2] = rank, score
    for query_id, candidates in sorted(rankings.items()):
        rrf_scores = [
            (-round(sum(1 / (60 + r) for r in entry[::2] if r), 9), chunk)
            for chunk, entry in candidates.items()
        ]
        top_k = enumerate(sorted(rrf_scores)[: max_hits[query_id]], 1)
        expected += [
            (query_id, rank, chunk, -score, *candidates[chunk])
            for rank, (score, chunk) in top_k
        ]
    assert any(hit[4] and not hit[6] for hit in expected) and any(
        hit[6] and not hit[4] for hit in expected
    )
    assert rows(search.fused_chunk_search(spark, input_dir)) == expected


def test_hybrid_chunk_search_returns_no_hits_for_empty_tables(spark, tmp_path):
    assert rows(search.fused_chunk_search(spark, write_inputs(tmp_path))) == []
