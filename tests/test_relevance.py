"""Tests for stemming, BM25 and reciprocal rank fusion against a pure-Python reference implementation."""

import math
from collections import defaultdict

import pytest

from econlake import schemas
from econlake.functions.stemming import stem
from econlake.operators import relevance
from econlake.operators.vector_table import INDICATOR_REF_TYPE
from econlake.plans import serving
from econlake.plans.text_indexes import StoredTermIndex
from econlake.queries import search, search_sql
from tests.builders import make_named_indicators
from tests.support import data_dir, frame, rows, run_sql, vector

STEMS = {
    "consigned consigning consignment": "consign",
    "consistency consistently consists": "consist",
    "consolation consoles consolingly": "consol",
    "consolatory": "consolatori",
    "conspicuously": "conspicu",
    "conspiracy": "conspiraci",
    "conspirators conspired": "conspir",
    "constables": "constabl",
    "knackeries": "knackeri",
    "knightly knights": "knight",
    "knitted knitting": "knit",
    "knives": "knive",
    "generate generating generation": "generat",
    "generously": "generous",
    "communism": "communism",
    "hoping hoped hopeful": "hope",
    "hopping": "hop",
    "agreed": "agre",
    "feed": "feed",
    "proceeds proceeding": "proceed",
    "ties": "tie",
    "cries cry": "cri",
    "gas": "gas",
    "gaps": "gap",
    "caresses": "caress",
    "says saying": "say",
    "employment employer": "employ",
    "yearly": "year",
    "relational": "relat",
    "national": "nation",
    "formative": "format",
    "informative": "inform",
    "electricity electrical": "electr",
    "technology": "technolog",
    "controlling": "control",
    "agreement": "agreement",
    "aged": "age",
    "skies": "sky",
    "news": "news",
    "by": "by",
    "cafés": "cafés",
    "1990s": "1990s",
}


def stem_text(text: str) -> list[str]:
    normalized = "".join(
        char if char.isalpha() or char.isdecimal() else " " for char in text.lower()
    )
    return [stem(word) for word in normalized.split()]


def reference_text_ranking(query: str, catalog: dict[str, list[str]]) -> list[tuple]:
    query_terms = set(stem_text(query))
    avg_doc_length = sum(map(len, catalog.values())) / len(catalog)
    scores = defaultdict(float)
    for term in query_terms:
        doc_freq = sum(term in terms for terms in catalog.values())
        idf = math.log(1 + (len(catalog) - doc_freq + 0.5) / (doc_freq + 0.5))
        for code, terms in catalog.items():
            if query_terms <= set(terms):
                term_freq = terms.count(term)
                scores[code] += (
                    idf
                    * 2.2
                    * term_freq
                    / (term_freq + 1.2 * (0.25 + 0.75 * len(terms) / avg_doc_length))
                )
    return sorted(
        ((code, round(score, 6)) for code, score in scores.items()),
        key=lambda hit: (-hit[1], hit[0]),
    )[:50]


@pytest.mark.parametrize("words", STEMS)
def test_words_reduce_to_expected_stem(words):
    assert set(map(stem, words.split())) == {STEMS[words]}


def test_fused_ranking_matches_reference_implementation(spark):
    dataset_dir, expected = data_dir("sf0.01"), []
    catalog_sql = "SELECT indicator_code, concat_ws(' ', indicator_name, description) FROM indicator_catalog"
    catalog = {
        code: stem_text(text) for code, text in rows(run_sql(dataset_dir, catalog_sql))
    }
    knn_rows = rows(run_sql(dataset_dir, search_sql.NEAREST_CODES))
    for query_id, query, max_hits in rows(
        run_sql(dataset_dir, search_sql.VALID_SEARCHES), "query_id", "q", "max_hits"
    ):
        text_hits = {
            code: (rank, score)
            for rank, (code, score) in enumerate(
                reference_text_ranking(query, catalog), 1
            )
        }
        vector_hits = {
            code: (rank, score)
            for hit_query_id, rank, code, score in knn_rows
            if hit_query_id == query_id and rank <= 10
        }
        rankings = (text_hits, vector_hits)
        rrf_scores = {
            code: sum(1 / (60 + hits[code][0]) for hits in rankings if code in hits)
            for code in text_hits | vector_hits
        }
        for rank, (score, code) in enumerate(
            sorted((-round(rrf_scores[code], 9), code) for code in rrf_scores)[
                :max_hits
            ],
            1,
        ):
            ranks_and_scores = [
                value for hits in rankings for value in hits.get(code, (None, None))
            ]
            expected.append((query_id, rank, code, -score, *ranks_and_scores))
    assert any(hit[4] and not hit[6] for hit in expected)
    assert rows(search.fused_search(spark, dataset_dir)) == expected


def test_text_hit_without_embedding_can_rank_first_and_term_index_is_reused(
    spark, lake, monkeypatch
):
    indicator_names = {"A": "Exports of wool", **{f"V{n:02}": None for n in range(12)}}
    catalog_df = make_named_indicators(spark, indicator_names)
    vectors_df = frame(
        spark,
        schemas.VECTOR_STORE,
        [(INDICATOR_REF_TYPE, f"V{n:02}", vector(1, n), None, None) for n in range(12)],
    )
    StoredTermIndex(lake).build(catalog_df)
    monkeypatch.delattr(relevance, "postings")
    requests = [
        (1, "wool exporting", 2, None, vector(1)),
        (2, "exported", 9, None, None),
        (3, "?!", 9, None, vector()),
    ]
    requests += [(4, "wool imports", 9, None, None)]
    hits_df = serving.run_hybrid_search(
        lake, frame(spark, schemas.SEARCH_REQUESTS, requests), vectors_df, catalog_df
    )
    assert rows(hits_df, "query_id", "rank", "indicator_code") == [
        (1, 1, "A"),
        (1, 2, "V00"),
        (2, 1, "A"),
    ]
