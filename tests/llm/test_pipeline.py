"""Test the pipeline on edge-case rows and with large-corpus query plans. All texts and URLs are synthetic."""

import pytest

import corpus_pipeline
from econlake.llm import queries
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_words,
    perturb_words,
    with_conflicting_columns,
)
from tests.support import frame, rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the input tables. Documents with ids 0-19 or null are clean; the rest are low quality, duplicates or contaminated."""
    word_lists = [generate_words(60, seed) for seed in range(19)] + [
        generate_words(5_000, 19)
    ]
    word_lists += [
        [],
        ["short"],
        word_lists[0],
        perturb_words(word_lists[1], 59),
        generate_words(60, 20) + ["blue", "whale"],
    ]
    doc_rows = [
        (n, [None, "web"][n % 2], " ".join(words)) for n, words in enumerate(word_lists)
    ]
    doc_rows += [
        doc_rows[2],
        (None, None, " ".join(generate_words(60, 21))),
        (30, "web", None),
    ]
    pages = [(n, "http://a.example", f"<nav>menu</nav><p>own {n}") for n in range(4)]
    tables = {
        "documents": with_conflicting_columns(
            frame(spark, SOURCE_DOCUMENT_SCHEMA, doc_rows), "size", "shard", "positions"
        ),
        "benchmark": frame(
            spark, "item_id long, text string", [(1, "Blue whale!"), (None, None)]
        ),
        "labels": frame(
            spark, "doc_id long, quality int", [(n, int(n < 20)) for n in range(22)]
        ),
        "pages": frame(spark, "page_id long, url string, html string", pages),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_shards_contain_only_clean_rows_with_and_without_broadcast_joins(
    spark, folder, as_if_large
):
    sharded = corpus_pipeline.run(spark, folder).toArrow()
    assert (
        {None, *range(0, 20, 2)}
        <= set(sharded["doc_id"].to_pylist())
        <= {None, *range(20)}
    )
    assert sharded["doc_id"].to_pylist().count(2) == 3
    assert_conflicting_columns_preserved(sharded)
    as_if_large()
    assert rows(corpus_pipeline.run(spark, folder)) == rows(sharded)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.pages_without_boilerplate,
        queries.balanced_shards,
        queries.quality_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_same_rows_without_broadcast_joins(
    spark, folder, as_if_large, query
):
    expected = rows(query(spark, folder))
    as_if_large()
    assert rows(query(spark, folder)) == expected


def test_empty_input_produces_no_shards(spark, folder):
    stages = [("nothing", lambda _, docs, __: docs.limit(0)), *corpus_pipeline.STAGES]
    assert rows(corpus_pipeline.run(spark, folder, stages)) == []
