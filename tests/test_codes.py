"""Tests for vector quantization: reconstruction accuracy and search recall."""

import numpy as np
import pyarrow.compute as pc
import pytest

from econlake import schemas
from econlake.functions.codebooks import CODEBOOK_SIZE, Codebook
from econlake.operators import quantization, search
from econlake.operators.ranking import sample_per_group
from econlake.operators.vector_table import CHUNK_REF_TYPE, INDICATOR_REF_TYPE
from econlake.plans.codes import QuantizedVectorStore
from econlake.queries import search_sql
from econlake.queries.common_sql import IS_SEARCHABLE_EMBEDDING
from econlake.queries.search import compress_vectors, compressed_chunk_search
from econlake.sources.inputs import read_input
from tests.support import (
    data_dir,
    frame,
    check_hits_and_get_recall,
    rows,
    run_sql,
    unit_vectors,
    vector,
)
from tests.test_search import make_vector_df, random_vectors, make_searches


def compute_recall(hits, input_dir: str) -> float:
    searches = run_sql(
        input_dir, f"FROM ({search_sql.VALID_SEARCHES}) WHERE {IS_SEARCHABLE_EMBEDDING}"
    )
    corpus = unit_vectors(
        run_sql(input_dir, search_sql.CHUNK_VECTORS), "ref_id", "vector"
    )
    max_hits = dict(rows(searches, "query_id", "max_hits"))
    return check_hits_and_get_recall(
        hits, unit_vectors(searches, "query_id", "embedding"), max_hits, corpus
    )


def test_each_quantization_level_reduces_holdout_error_and_encoding_is_batch_independent():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((1_200, 12)) @ rng.standard_normal((12, 200))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    codebook = Codebook.fit(points[:1_000])
    holdout = points[1_000:]
    codes = codebook.encode(holdout)
    coarse = codebook.coarse[codes[:, 0]]
    reconstructions = (
        coarse,
        coarse + codebook.fine[codes[:, 1]],
        codebook.decode(codes),
    )
    coarse_error, fine_error, final_error = (
        np.square(holdout - decoded).sum(axis=1).mean() for decoded in reconstructions
    )
    assert 1 > coarse_error > 1.5 * fine_error > 20 * final_error
    assert codes.shape == (200, 96)
    assert np.array_equal(
        codes[:20], np.vstack([codebook.encode(row[None]) for row in holdout[:20]])
    )
    assert len(codebook) * CODEBOOK_SIZE * 768 <= 1_000_000


def test_encodes_all_searchable_vectors_with_high_fidelity(spark):
    input_dir = data_dir("sf0.01")
    result = compress_vectors(spark, input_dir).toArrow()
    for ref_type in (INDICATOR_REF_TYPE, CHUNK_REF_TYPE):
        stored = run_sql(
            input_dir,
            f"FROM vector_store WHERE ref_type = '{ref_type}' AND {IS_SEARCHABLE_EMBEDDING}",
        )
        encoded = result.filter(pc.field("ref_type") == ref_type)
        original, decoded = unit_vectors(stored, "ref_id", "embedding"), unit_vectors(
            encoded, "ref_id", "restored"
        )
        assert rows(encoded, "ref_id") == rows(stored, "ref_id")
        assert dict(rows(encoded, "ref_id", "fidelity")) == pytest.approx(
            {key: original[key] @ decoded[key] for key in original}
        )
        assert np.mean(encoded["fidelity"]) >= 0.85
        assert {len(code) for (code,) in rows(encoded, "code")} == {96}


def test_compressed_chunk_search_meets_recall_target(spark):
    assert (
        compute_recall(
            compressed_chunk_search(spark, data_dir("sf0.01")), data_dir("sf0.01")
        )
        >= 0.9
    )


def test_codebook_trained_on_sample_meets_recall_target_and_full_shortlist_is_exact(
    spark, lake
):
    input_dir = data_dir("sf0.1")
    store = read_input(spark, input_dir, "vector_store").filter(
        f"ref_type = '{CHUNK_REF_TYPE}'"
    )
    searches = search.validate_searches(
        read_input(spark, input_dir, "search_requests")
    ).valid
    QuantizedVectorStore(lake, "chunks").build(store, sample_rows=550)
    quantized_store = QuantizedVectorStore(lake, "chunks")
    assert (
        compute_recall(
            quantized_store.search(CHUNK_REF_TYPE, searches, store), input_dir
        )
        >= 0.9
    )
    exhaustive_hits = quantized_store.search(
        CHUNK_REF_TYPE,
        searches.filter("query_id % 60 = 0"),
        store,
        shortlist=10_000,
        probes=CODEBOOK_SIZE,
    )
    assert (
        rows(exhaustive_hits)
        == rows(
            run_sql(
                input_dir, f"FROM ({search_sql.NEAREST_CHUNKS}) WHERE query_id % 60 = 0"
            )
        )
        != []
    )


def test_update_trains_codebooks_only_for_new_ref_types(spark, lake):
    def make_store(*records: tuple):
        return frame(
            spark, schemas.VECTOR_STORE, [(*record, None, None) for record in records]
        )

    quantized_store = QuantizedVectorStore(lake, "vectors")
    quantized_store.build(
        make_store(
            (CHUNK_REF_TYPE, "kept", vector(1)),
            (CHUNK_REF_TYPE, "moved", vector(-1)),
            (CHUNK_REF_TYPE, "zeroed", vector(0, 1)),
        )
    )
    (initial_codebook,) = rows(quantized_store.codebooks())
    quantized_store.update(
        make_store(
            (CHUNK_REF_TYPE, "moved", vector(7)),
            (CHUNK_REF_TYPE, "zeroed", vector()),
            ("sound", "new", vector(1, 1)),
        )
    )
    assert rows(quantized_store.codebooks())[0] == initial_codebook
    unchanged, updated, inserted = rows(
        quantized_store.restored(), "ref_id", "code", "restored"
    )
    assert (unchanged[0], updated[0], inserted[0]) == ("kept", "moved", "new")
    assert unchanged[1:] == updated[1:]
    assert (
        rows(
            quantized_store.search(
                "unknown", make_searches(spark, {}).valid, make_store()
            )
        )
        == []
    )


def test_encoding_is_identical_when_codebooks_exceed_broadcast_limit(spark):
    vectors = make_vector_df(spark, random_vectors(90, copies=30)).union(
        make_vector_df(spark, random_vectors(3), "other")
    )
    codebooks = frame(spark, schemas.CODEBOOKS, rows(quantization.fit(vectors, 10)))
    broadcast, tiled = (
        rows(quantization.encode(vectors, codebooks, limit)) for limit in (2, 1)
    )
    assert broadcast == tiled
    assert len({code for _, _, _, code, _ in tiled}) == 61 + 3


def test_sample_per_group_caps_large_groups_and_keeps_small_groups(spark):
    df = spark.range(50_003).selectExpr("id", "id < 3 AS is_rare")
    sample = sample_per_group(df, "is_rare", "id", 2_000)
    assert rows(sample.groupBy("is_rare").count()) == [(False, 2_000), (True, 3)]
