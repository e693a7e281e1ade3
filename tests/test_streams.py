"""Tests for streaming jobs that are stopped after each micro-batch and forced to replay it. Chat data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from econlake import schemas
from econlake.models.text import CitationStubModel
from econlake.operators.chunking import ChunkingConfig
from econlake.operators.inference import GenerationConfig
from econlake.sources.tables import MAX_APPENDS, Table
from econlake.streaming.feeds import read_file_stream, replay
from econlake.streaming.jobs import StreamingJobs
from tests.builders import (
    make_bronze,
    make_facts,
    make_indicators,
    make_chat_log,
    page,
    record,
    make_source_pages,
    make_series_body,
)
from tests.support import at, make_catalogs, frame, rows, vector


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Run a job on one micro-batch, then delete its checkpoint commit file to simulate a crash before the commit."""

    def run_batch(start_query, batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        start_query(
            read_file_stream(spark, str(tmp_path / "inbox"), batch_df.schema)
        ).awaitTermination()
        last_commit = max(Path(lake.root).glob("_streams/*/commits/[0-9]"))
        for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
            commit_file.unlink()

    return run_batch


@pytest.fixture
def catalogs(spark):
    return make_catalogs(spark, ["AAA"], ["GVO"])


def test_fetch_is_published_when_complete_and_retracted_when_invalidated(
    spark, lake, catalogs, deliver
):
    jobs = StreamingJobs(lake)

    def ingest_and_get_years(*pages):
        deliver(
            lambda stream_df: jobs.ingest_indicators(stream_df, catalogs),
            make_source_pages(spark, *pages),
        )
        return [
            year for (year,) in rows(lake.read_input("bronze_observations"), "year")
        ]

    second_page = page(1, make_series_body([record("2002"), None], 2), 2)
    assert ingest_and_get_years(
        second_page, page(2, make_series_body([record("2010")]))
    ) == [2010]
    assert ingest_and_get_years(
        second_page, page(1, make_series_body([record("2001")], 2), attempt=2)
    ) == [2001, 2002, 2010]
    assert ingest_and_get_years(
        page(1, None, status=503), page(2, "[]", attempt=2)
    ) == [2001, 2002]
    assert rows(jobs.rejected_records()) == [(1, 2, 1, "not_object", "null")]


def test_late_rows_do_not_overwrite_newer_silver_rows(spark, lake, deliver):
    lake.silver.replace(make_bronze(spark, {"year": 2019, "ingested_at": at(9)}))
    deliver(
        StreamingJobs(lake).upsert_silver,
        make_bronze(spark, {"value": None, "ingested_at": at(5)}),
    )
    deliver(
        StreamingJobs(lake).upsert_silver,
        make_bronze(spark, {"country_code": "aaa"}, {"year": 2019, "value": 2.0}),
    )
    assert rows(lake.silver.read(), "year", "value") == [(2019, 1.0), (2020, None)]


def test_revision_of_earlier_year_does_not_overwrite_latest_value(
    spark, lake, catalogs, deliver
):
    for observation in (
        {"year": 2021, "value": None},
        {"ingested_at": at(9)},
        {"year": 2031},
    ):
        deliver(
            lambda stream_df: StreamingJobs(lake).track_latest_values(
                stream_df, catalogs
            ),
            make_bronze(spark, observation),
        )
    assert rows(lake.latest_values.read(), "year", "value") == [(2021, None)]


def test_load_counts_include_late_rows_and_are_idempotent_on_replay(
    spark, lake, catalogs, deliver
):
    for observation in (
        {"ingested_at": at(9)},
        {"ingested_at": at(1, 0, 59)},
        {"source": " api", "country_code": None},
    ):
        deliver(
            lambda stream_df: StreamingJobs(lake).monitor_loads(stream_df, catalogs),
            make_bronze(spark, observation),
        )
    assert rows(lake.hourly_loads.read()) == [
        (at(1), "api", 2, 0, 1, 1, 0),
        (at(9), "api", 1, 0, 0, 0, 0),
    ]


def test_citation_counts_deduplicate_across_batches(spark, lake, deliver):
    for query_id in (1, 2, 1):
        turn = {
            "query_id": query_id,
            "asked_at": at(1, 21 + query_id),
            "reply": "[IND:GVO] [IND:GVO] [IND:ZZZ]",
        }
        deliver(
            lambda stream_df: StreamingJobs(lake).count_citations(
                stream_df, make_indicators(spark)
            ),
            make_chat_log(spark, turn),
        )
    assert rows(lake.daily_citations.read()) == [
        (at(1).date(), "GVO", "Output", 2, at(1, 23))
    ]


def test_new_report_version_replaces_all_stale_chunks(spark, lake, deliver):
    reports_df = frame(spark, "doc_id string, txt_url string", [("1", "u"), ("2", "u")])
    for download in [
        (at(1), 200, "a long edition"),
        (at(3), 200, "new"),
        (at(3), 200, "a late one"),
        (at(4), 503, "busy"),
    ]:
        downloads_df = frame(spark, schemas.DOWNLOADS, [("u", *download)])
        deliver(
            lambda stream_df: StreamingJobs(lake).chunk_reports(
                stream_df, reports_df, ChunkingConfig(4, 0)
            ),
            downloads_df,
        )
    assert rows(lake.chunks.read(), "chunk_id", "text") == [
        ("1_0000", "new"),
        ("2_0000", "new"),
    ]


def test_files_read_per_batch_stay_bounded(spark, lake, tmp_path, monkeypatch):
    file_counts, original_lookup = [], Table.lookup

    def spy_lookup(table, keys):
        result_df = original_lookup(table, keys)
        file_counts.append(len(result_df.inputFiles()))
        return result_df

    monkeypatch.setattr(Table, "lookup", spy_lookup)
    (tmp_path / "inbox").mkdir()
    for day in range(1, 31):
        download = {
            "txt_url": [f"u{day % 10}"],
            "fetched_at": [at(day)],
            "body": [f"edition {day}"],
        }
        pq.write_table(
            pa.table(download | {"status": pa.array([200], pa.int32())}),
            tmp_path / f"inbox/{day}.parquet",
        )
    reports_df = frame(
        spark, "doc_id string, txt_url string", [(str(n), f"u{n}") for n in range(10)]
    )
    stream_df = read_file_stream(
        spark, str(tmp_path / "inbox"), schemas.DOWNLOADS, files_per_batch=1
    )
    StreamingJobs(lake).chunk_reports(
        stream_df, reports_df.coalesce(1)
    ).awaitTermination()
    assert len(file_counts) == 30
    assert max(file_counts) <= 2 * MAX_APPENDS
    assert rows(lake.chunks.read(), "text") == [
        (f"edition {day}",) for day in range(21, 31)
    ]


def test_invalid_vector_write_is_quarantined_exactly_once(spark, lake, deliver):
    for write in [
        (1, "t", "a", None, None, at(1)),
        (3, "t", "a", vector(3), None, at(3)),
        (2, "t", "a", vector(2), None, at(2)),
    ]:
        deliver(
            StreamingJobs(lake).upsert_vectors,
            frame(spark, schemas.VECTOR_WRITES, [write]),
        )
    assert rows(lake.vectors.read(), "write_id", "created_at") == [(3, at(2))]
    assert rows(lake.side_output("rejected_vector_writes").read(), "write_id") == [(1,)]


def test_each_question_is_answered_exactly_once(spark, lake, deliver):
    def start_query(stream_df):
        return StreamingJobs(lake).answer_questions(
            stream_df,
            make_indicators(spark),
            make_facts(spark, 1.0),
            GenerationConfig(CitationStubModel()),
        )

    lake.answers.append(frame(spark, schemas.ANSWERS, [{"query_id": 7}]))
    deliver(
        start_query,
        make_chat_log(
            spark,
            {"question": "GVO AAA"},
            {"query_id": 7, "question": "answered by a batch job"},
        ),
    )
    deliver(
        start_query, make_chat_log(spark, {"question": "GVO AAA"}, {"question": "?"})
    )
    assert rows(lake.answers.read(), "query_id", "evidence_rows", "sources") == [
        (0, 1, ["GVO"]),
        (1, 0, []),
        (7, None, None),
    ]


def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path):
    spark.range(1000, numPartitions=4).write.parquet(str(tmp_path / "table"))
    batches = []
    writer = replay(spark.read.parquet(str(tmp_path / "table"))).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df))
    ).start().awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(n,) for n in range(1000)]
