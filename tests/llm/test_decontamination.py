import random
import re

import pytest

from econlake.llm import decontamination, frames
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    perturb_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import frame, rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "broadcast_bytes",
    [frames.BROADCAST_BYTES, 0],
    ids=["broadcast", "too large for that"],
)
def test_find_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    common_prefix = "which of the following is true".split()
    items = [
        generate_words(length, length)
        for length in (2, 5, 6, 9, 14, 20, 21, 36, 37, 70, 400)
    ]
    items += [common_prefix + generate_words(12, seed) for seed in range(100, 110)]
    texts = [
        items[0],
        generate_words(80_000, 999) + items[4],
        sum(items, []),
        *[common_prefix] * 50,
    ]
    for n in range(600):
        item = rng.choice(items)
        excerpt = perturb_words(item, *rng.sample(range(len(item)), rng.randrange(3)))
        texts.append(
            generate_words(rng.randrange(40), 1_000 + n)
            + excerpt[rng.randrange(1 + len(item) // 4) :]
        )

    expected, item_shingles = [], [build_shingles(item, 5) for item in items]
    for doc_id, doc_shingles in enumerate(
        build_shingles(text, 5) | build_shingles(text, 2) for text in texts
    ):
        overlaps = [
            (item_id, len(shingles), len(shingles & doc_shingles))
            for item_id, shingles in enumerate(item_shingles)
        ]
        expected += [
            (doc_id, item_id, size, shared)
            for item_id, size, shared in overlaps
            if 100 * shared >= 80 * size
        ]
    matches_df = decontamination.find_contamination(
        make_documents(spark, texts),
        make_documents(spark, items).toDF("item_id", "text"),
    )
    assert (
        rows(matches_df, "doc_id", "item_id", "item_shingles", "shared_shingles")
        == expected
    )
    assert any(100 * shared == 80 * size for _, _, size, shared in expected)


def test_short_and_unsegmented_items_match_as_substrings(spark):
    items = [
        "Rumpelstiltskin",
        "blue whale",
        "E = mc 2",
        "Who wrote Moby Dick?",
        "中国的首都是哪里",
        "北京",
        "กรุงเทพ",
    ]
    filler = " ".join(generate_words(300))
    texts = [f"{filler} {item} {filler}" for item in items]
    texts += [
        "请问中国的首都是哪里呢？是北京吧",
        "ไปกรุงเทพกัน",
        "whale blue, who wrote Moby",
        "南京在北方",
        filler,
    ]
    matches_df = decontamination.find_contamination(
        make_documents(spark, texts),
        make_documents(spark, items).toDF("item_id", "text"),
    )
    expected = [
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item in text
    ]
    assert rows(matches_df, "doc_id", "item_id") == expected


def test_sketches_exclude_prefix_common_to_all_items(spark):
    benchmark_df = make_documents(
        spark, [generate_words(12) + generate_words(20, seed) for seed in range(1, 60)]
    ).toDF("item_id", "text")
    sketches_df = decontamination._build_sketches(
        decontamination._prepare_benchmark_items(benchmark_df, 5, 80), 80
    )
    minima = [
        minimum for (sketch,) in rows(sketches_df, "minima") for minimum in sketch
    ]
    assert len(set(minima)) == len(minima) == 59 * 8


def test_items_with_long_common_prefix_match_only_their_own_documents(spark):
    items = [generate_words(27) + generate_words(10, seed) for seed in range(1, 4_001)]
    benchmark_df = make_documents(spark, items).toDF("item_id", "text")
    sketches_df = decontamination._build_sketches(
        decontamination._prepare_benchmark_items(benchmark_df, 5, 80), 80
    )
    minima = [
        minimum for (sketch,) in rows(sketches_df, "minima") for minimum in sketch
    ]
    assert len(set(minima)) == len(minima)
    matches_df = decontamination.find_contamination(
        make_documents(spark, items), benchmark_df
    )
    assert rows(matches_df, "doc_id", "item_id") == [(n, n) for n in range(len(items))]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = "Où est la gare, s'il vous plaît?"
    reformatted_item = "Q: " + re.sub("[ ,]+", "\n", item.upper())
    input_rows = [
        (1, reformatted_item),
        (1, reformatted_item),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, input_rows), "document", "item_id"
    )
    benchmark_df = with_conflicting_columns(
        frame(
            spark,
            ITEM_SCHEMA,
            [(7, item), (7, item), (None, item), (8, None), (9, "?!")],
        ),
        "doc_id",
    )
    matches = rows(
        decontamination.find_contamination(docs_df, benchmark_df),
        "doc_id",
        "item_id",
        "containment",
    )
    assert matches == [(None, None, 1.0), (None, 7, 1.0), (1, None, 1.0), (1, 7, 1.0)]
    decontaminated = decontamination.drop_contaminated(docs_df, benchmark_df).toArrow()
    assert rows(decontaminated, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    assert decontaminated.column_names == docs_df.columns
    assert_conflicting_columns_preserved(decontaminated)


def test_empty_inputs_have_no_contamination(spark):
    docs_df = make_documents(spark, [generate_words(20)])
    benchmark_df = frame(spark, ITEM_SCHEMA, [(1, "an item")])
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    )
    assert (
        rows(decontamination.find_contamination(docs_df.limit(0), benchmark_df)) == []
    )
