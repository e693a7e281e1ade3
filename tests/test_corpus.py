from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from econlake import schemas
from econlake.functions.batches import build_string_list_array
from econlake.models.embedders import HashingEmbedder
from econlake.operators import reports
from econlake.operators.chunking import ChunkingConfig, chunk_texts
from econlake.operators.inference import EmbeddingConfig
from econlake.plans import ingestion
from econlake.plans.refresh import index_reports
from tests.builders import listing, make_listing_body, make_source_pages
from tests.support import at, make_catalogs, frame, rows


def make_reports(spark, *records: dict):
    return reports.current(
        frame(
            spark,
            schemas.REPORTS,
            [{"ingested_at": at(1)} | report for report in records],
        )
    )


@pytest.mark.parametrize(
    "text, size, overlap, expected",
    [
        (None, 10, 0, []),
        (" \n\x1c\N{IDEOGRAPHIC SPACE}", 10, 0, []),
        ("a" * 100, 100, 10, ["a" * 100]),
        ("1234567890", 6, 2, ["123456", "567890"]),
        ("one two\n\nsix. ten", 14, 0, ["one two", "six. ten"]),
        ("a.bcdefghij", 8, 0, ["a.bcdefg", "hij"]),
        ("abcd! e.fgh", 8, 1, ["abcd!", "e.fgh"]),
        ("a" + " " * 20 + "𝛽", 4, 1, ["a", "𝛽"]),
    ],
)
def test_chunk_boundaries(text, size, overlap, expected):
    assert ChunkingConfig(size, overlap).split(text) == expected


@given(st.text("ab .!?\n𝛽", max_size=200), st.integers(1, 30), st.data())
def test_chunks_respect_size_limit_and_preserve_content(text, size, data):
    overlap = data.draw(st.integers(0, size // 2))
    chunks = ChunkingConfig(size, overlap).split(text)
    assert all(0 < len(chunk) <= size and chunk in text for chunk in chunks)
    remaining = iter("".join(chunks))
    assert all(character in remaining for character in "".join(text.split()))


@pytest.mark.parametrize("size, overlap", [(0, 0), (10, 6), (10, -1)])
def test_rejects_invalid_chunk_size_or_overlap(size, overlap):
    with pytest.raises(ValueError):
        ChunkingConfig(size, overlap)


@pytest.mark.parametrize(
    "lists", [[], [[], []], [[""]], [["a", "", "é𝛽\x00"], [], ["bc"], []]]
)
def test_string_list_array_round_trip(lists):
    array = build_string_list_array(iter(lists))
    array.validate(full=True)
    assert (str(array.type), array.to_pylist()) == ("list<item: string>", lists)


def test_chunk_ids_grow_beyond_four_digits(spark):
    documents = frame(spark, schemas.CORPUS, [(7, "𝛽" * 10_001), (8, None), (9, " ")])
    chunks = rows(
        chunk_texts(documents, ChunkingConfig(1, 0)),
        "chunk_index",
        "chunk_id",
        "total_chunks",
        "char_count",
    )
    assert (len(chunks), chunks[0], chunks[-1]) == (
        10_001,
        (0, "7_0000", 10_001, 1),
        (10_000, "7_10000", 10_001, 1),
    )


def test_report_deduplication_keeps_latest_row_and_breaks_ties_by_smallest_value(spark):
    current_reports = make_reports(
        spark,
        {"doc_id": "1", "title": "old", "abstract": "kept nowhere"},
        {"doc_id": "1", "title": "z", "ingested_at": at(2)},
        *[
            {"doc_id": "2", "topics": topics}
            for topics in (["b"], ["a", "z"], ["a", None])
        ],
        *[{"doc_id": doc_id} for doc_id in ("", None)],
    )
    assert rows(
        current_reports, "doc_id", "title", "abstract", "topics", "bronze_rows"
    ) == [
        ("1", "z", None, None, 2),
        ("2", None, None, ["a", None], 3),
    ]


def test_published_on_is_null_for_invalid_dates(spark):
    expected_dates = {
        "2020-02-29T23:00:00-05:00": date(2020, 2, 29),
        "2021-02-29": None,
        "2021": None,
        "2021-1-5": None,
        "": None,
    }
    current_reports = make_reports(
        spark,
        *(
            {"doc_id": str(n), "display_date": text}
            for n, text in enumerate(expected_dates)
        ),
    )
    assert dict(rows(current_reports, "display_date", "published_on")) == expected_dates


def test_replaces_chunks_only_for_reports_with_text(spark, lake):
    current_reports = make_reports(
        spark,
        *(
            {"doc_id": url or "none", "txt_url": url}
            for url in ("ok", "blank", "down", "new", "")
        ),
    )
    downloads = [
        ("ok", at(1), 200, "old edition"),
        ("ok", at(2), 200, "a"),
        ("ok", at(2), 200, "b"),
        ("ok", at(3), 503, "busy"),
        ("blank", at(1), 200, "\x1f\n"),
        ("blank", at(2), 404, "gone"),
        ("down", at(1), None, None),
        ("", at(1), 200, "x"),
    ]
    lake.chunks.replace(
        frame(
            spark,
            schemas.CHUNKS,
            [
                {"doc_id": doc_id, "text": "stale"}
                for doc_id in ("ok", "ok", "down", None)
            ],
        )
    )
    for _ in range(2):
        ingestion.ingest_texts(
            lake, current_reports, frame(spark, schemas.DOWNLOADS, downloads)
        )
        assert rows(lake.chunks.read(), "doc_id", "text") == [
            (None, "stale"),
            ("down", "stale"),
            ("ok", "b"),
        ]
    assert rows(
        lake.side_output("reports_without_text").read(), "doc_id", "reason"
    ) == [
        ("blank", "blank"),
        ("down", "failed"),
        ("new", "not_fetched"),
        ("none", "no_url"),
    ]


def test_index_reports_is_idempotent(spark, lake):
    pages = make_source_pages(
        spark,
        listing(
            1, make_listing_body({"a": {"id": "1", "txturl": "u"}, "b": {"id": "2"}})
        ),
    )
    downloads = frame(spark, schemas.DOWNLOADS, [("u", at(1), 200, "x" * 1600)])
    args = (
        lake,
        pages,
        make_catalogs(spark, ["AAA"], []).countries,
        downloads,
        EmbeddingConfig(HashingEmbedder()),
    )
    assert rows(index_reports(*args)) == [("1", "", 2, 1750, 2), ("2", "", 0, 0, 0)]
    assert rows(index_reports(*args)) == [("1", "", 2, 1750, 0), ("2", "", 0, 0, 0)]
    assert (
        rows(lake.vectors.read(), "ref_id")
        == rows(lake.chunks.read(), "chunk_id")
        == [("1_0000",), ("1_0001",)]
    )
