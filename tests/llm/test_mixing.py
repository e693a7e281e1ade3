import random
from collections import Counter

import numpy as np
import pytest

from econlake.llm import mixing
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import frame, rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def make_corpus(spark, counts: dict):
    rng = random.Random(0)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return frame(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, source, "word\n" * rng.randint(1, 9)) for n, source in enumerate(sources)],
    )


def make_schedules(spark, **weights):
    return frame(spark, "source string, weights array<double>", list(weights.items()))


def reference_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate the word budget by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        remaining_words = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining_words * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sampling_meets_source_targets_and_is_deterministic(spark, many_slices):
    weights = {"": 1, "B": 2, "a": 3, "￿": 1, "𝛽": 2, None: 3}
    docs = make_corpus(spark, dict(zip(weights, (900, 5, 135, 200, 30, 300))))
    schedules = mixing.build_ramped_schedules(docs)
    plan = mixing.assign_positions(docs, schedules).toArrow()
    assert rows(mixing.assign_positions(docs.repartition(3), schedules)) == rows(plan)

    rows_by_source = {
        source: [row for row in plan.to_pylist() if row["source"] == source]
        for source in weights
    }
    sizes = {
        source: sum(row["text"].count("word") for row in rows_by_source[source])
        for source in weights
    }
    for source, target in reference_allocation(sizes, weights).items():
        sample_counts = [len(row["positions"]) for row in rows_by_source[source]]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows_by_source[source]
        )
        assert sum(row["taken"] for row in rows_by_source[source]) == pytest.approx(
            target, abs=4.5
        )
        assert max(sample_counts) <= min(min(sample_counts) + 1, 3)


def test_cumulative_word_counts_match_schedule_integral(spark, many_slices):
    weights = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "paused": [3.0, 0.0, 0.0, 3.0],
        "steady": [1.0, 1.0],
    }
    docs = make_corpus(spark, dict.fromkeys([*weights, "unplanned"], 300))
    schedules = make_schedules(spark, **weights)
    plan = rows(
        mixing.assign_positions(docs, schedules),
        "doc_id",
        "source",
        "size",
        "positions",
    )
    samples = sorted(
        (position, doc_id, source, size)
        for doc_id, source, size, positions in plan
        for position in positions
    )
    words_per_weight = sum(size for _, _, size, _ in plan) / 4
    for source, schedule in (weights | {"unplanned": [0, 0]}).items():
        for time in np.linspace(0.1, 1, 10):
            grid = np.linspace(0, time, 2_001)
            expected_words = words_per_weight * np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(schedule)), schedule), grid
            )
            actual_words = sum(
                size
                for position, _, doc_source, size in samples
                if doc_source == source and position <= time
            )
            assert actual_words == pytest.approx(expected_words, abs=4.6)

    curriculum_df = mixing.build_curriculum(docs, schedules)
    assert curriculum_df.columns == docs.columns
    assert curriculum_df.toArrow()["doc_id"].to_pylist() == [
        doc_id for _, doc_id, _, _ in samples
    ]


def test_remaining_budget_is_filled_with_short_documents_then_best_fit(spark):
    rng, sources = random.Random(0), "abcdefghijkl"
    docs = frame(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, sources[n % 12], "word " * rng.randint(1, 300)) for n in range(120)],
    )
    schedules = make_schedules(spark, **dict.fromkeys(sources, [1.0, 1.0]))
    candidates = rows(
        mixing.assign_positions(docs, schedules, 3.0),
        "positions",
        "source",
        "doc_id",
        "size",
    )
    plan = mixing.assign_positions(docs, schedules).toArrow()

    sampled_words, backfill_count = Counter(), 0
    for source, budget in set(rows(plan, "source", "target")):
        queue = [
            (doc_id, size)
            for _, doc_source, doc_id, size in sorted(candidates)
            if doc_source == source
        ]
        pending = list(queue)
        while pending[0][1] <= budget:
            (doc_id, size), pending = pending[0], pending[1:] or list(queue)
            sampled_words[doc_id], budget = sampled_words[doc_id] + size, budget - size
        for doc_id, size in [
            candidate for candidate in pending if candidate[1] <= budget
        ]:
            if size > budget:
                break
            pending.remove((doc_id, size))
            sampled_words[doc_id], budget, backfill_count = (
                sampled_words[doc_id] + size,
                budget - size,
                backfill_count + 1,
            )
        doc_id, size = min(
            [(None, 0), *pending], key=lambda candidate: abs(candidate[1] - budget)
        )
        sampled_words[doc_id] += size
    assert rows(plan, "doc_id", "taken") == [(n, sampled_words[n]) for n in range(120)]
    assert backfill_count > 0


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    input_rows = [
        (None, "a", "x y"),
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", None),
        (3, "b", ""),
        (4, "c", "z " * 200_000),
    ]
    docs = with_conflicting_columns(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, input_rows), "size", "target", "weights"
    )
    plan = mixing.assign_positions(docs, mixing.build_ramped_schedules(docs)).toArrow()
    assert rows(plan, "doc_id", "size", "source_size", "target", "taken") == [
        (None, 2, 4, 12, 6),
        *[(1, 1, 4, 12, 3)] * 2,
        (2, 0, 4, 12, 0),
        (3, 0, 0, 0, 0),
        (4, 200_000, 200_000, pytest.approx(199_992), 200_000),
    ]
    assert_conflicting_columns_preserved(plan)


def test_empty_input_returns_empty_curriculum(spark):
    docs = make_corpus(spark, {})
    assert (
        rows(mixing.build_curriculum(docs, mixing.build_ramped_schedules(docs))) == []
    )


@pytest.mark.parametrize(
    "weights", [None, [1.0], [1.0, -1.0], [1.0, None], [1.0, float("nan")]]
)
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        mixing.assign_positions(
            make_corpus(spark, {"a": 1}), make_schedules(spark, a=weights)
        )
