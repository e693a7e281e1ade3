import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from econlake.llm.hard_negatives import Miner, PackedVectors
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    make_embeddings,
    with_conflicting_columns,
)
from tests.support import frame, rows


def brute_force_triplets(records: list[tuple], is_anchor, miner: Miner) -> list[tuple]:
    valid_records = {
        vec_id: (label, [math.floor(miner.scale * x) for x in vector])
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, valid_records):
        label, anchor_vector = valid_records[anchor]
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor_vector, vector)), candidate)
            for candidate, (_, vector) in valid_records.items()
        )
        positives = [
            (candidate, -score)
            for score, candidate in scored
            if valid_records[candidate][0] == label and candidate != anchor
        ]
        negatives = [
            (candidate, -score)
            for score, candidate in scored
            if valid_records[candidate][0] != label
        ]
        for positive, positive_score in positives[: miner.positives]:
            eligible = [
                pair
                for pair in negatives
                if miner.min_percent * positive_score
                <= 100 * pair[1]
                <= miner.max_percent * positive_score
            ]
            for rank, (negative, negative_score) in enumerate(
                eligible[: miner.negatives], 1
            ):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, negative_score)
                )
    return sorted(triplets)


@settings(deadline=None, database=None)
@given(st.integers(0, 29), st.integers(1, 9), st.integers(1, 40), st.randoms())
def test_packed_scores_are_exact_at_every_field_width(
    bits, dimensions, num_candidates, rng
):
    def sample_vectors(num_vectors: int) -> np.ndarray:
        component_values = (-(2**bits), 2**bits, 0, rng.randint(-(2**bits), 2**bits))
        return np.array(
            [rng.choices(component_values, k=dimensions) for _ in range(num_vectors)],
            object,
        )

    candidates = sample_vectors(num_candidates)
    anchors = sample_vectors(3)
    packed = PackedVectors(
        candidates.astype(float), np.linalg.norm(anchors.astype(float), axis=1).max()
    )
    assert (
        packed.scores(anchors.astype(float)).tolist()
        == (anchors @ candidates.T).tolist()
    )


def test_packs_three_unit_vectors_per_word_and_raises_on_overflow():
    assert PackedVectors(np.full((7, 64), -33.0), 264).fields == 3
    with pytest.raises(OverflowError):
        PackedVectors(np.array([[2.0**32]]), 2.0**31)


@pytest.mark.parametrize("tiled", [False, True])
def test_triplets_match_brute_force_with_skewed_labels_and_ties(
    spark, as_if_large, tiled
):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-2, 3, (300, 5)) / 4).tolist()
    vectors[::3] = [vectors[0]] * 100
    embeddings_df = make_embeddings(
        spark, vectors, rng.choice(4, 300, p=[0.7, 0.1, 0.19, 0.01]).tolist()
    ).repartition(5)
    if tiled:
        as_if_large()
    expected = brute_force_triplets(
        rows(embeddings_df), lambda vec_id: vec_id % 5 == 0, Miner()
    )
    assert len(expected) > 500
    assert (
        rows(Miner().mine(embeddings_df.filter("vec_id % 5 = 0"), embeddings_df))
        == expected
    )


def test_score_bounds_are_inclusive_and_quantization_rounds_down(spark):
    vectors = [[1.0], [100.9], [96.0], [95.5], [50.0], [49.9], [-0.5]]
    embeddings_df = make_embeddings(spark, vectors, [0, 0, 1, 1, 1, 1, 0])
    assert rows(Miner(scale=1).mine(embeddings_df.limit(1), embeddings_df)) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [(n, [0.5 - n / 32, 0.25], n % 2) for n in range(12)]
    edge_case_rows = [
        (20, None, 0),
        (21, [1.0, None], 0),
        (22, [math.nan, 1.0], 1),
        (23, [math.inf, 0.0], 1),
        (24, [1.0], None),
    ]
    edge_case_rows += [
        (None, [0.5, 0.5], 0),
        (25, [], 0),
        (26, [0.0, 0.0], 1),
        (27, [0.375], 1),
        (-28, [0.5, 0.0, 9.0], 0),
    ]
    records = valid_rows + edge_case_rows + valid_rows[:5]
    embeddings_df = with_conflicting_columns(
        frame(spark, EMBEDDING_SCHEMA, records),
        "cell",
        "cells",
        "positives",
        "anchor_id",
    ).repartition(3)
    assert rows(Miner().mine(embeddings_df, embeddings_df)) == brute_force_triplets(
        records, lambda _: True, Miner()
    )
    for anchors_df, candidates_df in (
        (embeddings_df.limit(0), embeddings_df),
        (embeddings_df, embeddings_df.limit(0)),
    ):
        assert rows(Miner().mine(anchors_df, candidates_df)) == []


def test_supports_string_labels(spark):
    records = [(0, [1.0], "cat"), (1, [1.0], "cat"), (2, [0.75], "dog")]
    embeddings_df = frame(
        spark, "vec_id int, embedding array<double>, label string", records
    )
    assert rows(
        Miner().mine(embeddings_df, embeddings_df),
        "anchor_id",
        "positive_id",
        "negative_id",
    ) == [(0, 1, 2), (1, 0, 2)]
