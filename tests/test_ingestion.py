import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from econlake import schemas
from econlake.operators import fetches, records
from econlake.operators.validation import validate_required_keys
from econlake.plans import ingestion
from econlake.plans.ingestion import ReportScope, SeriesScope
from econlake.queries import embeddings
from tests.builders import (
    listing,
    make_listing_body,
    page,
    record,
    make_source_pages,
    make_series_body,
)
from tests.support import at, make_catalogs, frame, rows


def parse_records(spark, body: str):
    return records.observations(
        fetches.explode_series_records(
            fetches.get_valid_series_pages(make_source_pages(spark, page(1, body)))
        )
    )


def parse_listing_entries(spark, body: str):
    return fetches.explode_listing_entries(
        fetches.validate_pagination(
            fetches.validate_listing_pages(make_source_pages(spark, listing(1, body)))
        ).valid
    )


def test_fetch_stops_at_last_page_or_first_invalid_page(spark):
    body_by_page_count = {
        page_count: make_series_body([record()], page_count) for page_count in (1, 2, 3)
    }
    pages = make_source_pages(
        spark,
        page(1, body_by_page_count[2]),
        page(1, body_by_page_count[2]),
        page(1, None, 2, status=503),
        page(1, body_by_page_count[2], 2, attempt=3),
        page(2, body_by_page_count[1]),
        page(2, None, 2, attempt=4, status=500),
        page(3, body_by_page_count[3]),
        page(3, body_by_page_count[3], 3),
        page(4, body_by_page_count[2], 2),
        page(5, body_by_page_count[1]),
        page(5, None, attempt=2, status=None),
        page(6, body_by_page_count[2]),
        page(6, body_by_page_count[3], 2),
        page(6, body_by_page_count[3], 3, status=404),
        page(7, '[{"page": 1}, null]'),
        page(8, body_by_page_count[1], 0),
        page(8, body_by_page_count[1], 2**31 - 1),
    )
    assert rows(fetches.get_fetch_outcomes(fetches.series_pages(pages))) == [
        (1, "ok", None, 2, 2, 2),
        (2, "ok", None, 1, 0, 1),
        (3, "missing_page", 2, 1, 0, 0),
        (4, "missing_page", 1, 0, 0, 0),
        (5, "no_response", 1, 0, 1, 0),
        (6, "http_error", 3, 2, 0, 0),
        (7, "ok", None, 1, 0, 0),
        (8, "missing_page", 1, 0, 0, 0),
    ]


def test_series_page_requires_metadata_object_and_records_array(spark):
    valid_bodies = [
        "[{},[]]",
        ' [ {"pages":"1"} ,\n null ]\n',
        '[{"pages":9,"pages":1},[1]]',
        '[{"pages":null},[]]',
    ]
    # Synthetic response bodies, deliberately malformed.
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "[{},[],1]",
        "[[],[]]",
        '["{}",[]]',
        '[{},"[]"]',
        '[{},"null"]',
        "[{},{}]",
    ]
    invalid_bodies += [
        "[null,[]]",
        "[{},[]] junk",
        "[{},[]]]",
        "[{},[]][{},[]]",
        "[{},[{]]",
        "[{'a':1},[]]",
        "[{},[NaN]]",
        "<html>",
    ]
    pages = make_source_pages(
        spark,
        *(
            page(fetch_id, body)
            for fetch_id, body in enumerate(valid_bodies + invalid_bodies)
        ),
    )
    outcomes = [
        outcome
        for _, outcome in rows(
            fetches.get_fetch_outcomes(fetches.series_pages(pages)),
            "fetch_id",
            "outcome",
        )
    ]
    assert outcomes == ["ok"] * len(valid_bodies) + ["bad_format"] * len(invalid_bodies)


def test_invalid_records_are_rejected_individually_with_raw_json(spark):
    # Synthetic records; those with a rejection reason are deliberately malformed.
    cases = [
        (record(2023, "1e3"), None),
        (record("0007", None), None),
        (record(value="-.5") | {"country": "text", "indicator": None}, None),
        *[
            (item, "not_object")
            for item in (
                None,
                5,
                'say "no"',
                json.dumps(record()),
                [record()],
                True,
                "",
            )
        ],
        *[
            (record(year), "bad_date")
            for year in ("2023Q1", None, "", "12345", 2023.5, "2023\n", "٢٠٢٣", -1)
        ],
        *[
            (record(value=value), "bad_value")
            for value in ("n/a", "", "1e999", "NaN", "1d", "0x1p3", True, [1], {})
        ],
    ]
    parsed = parse_records(spark, make_series_body([item for item, _ in cases]))
    results = rows(parsed, "record_index", "reason", "record")
    assert [reason for _, reason, _ in results] == [reason for _, reason in cases]
    assert [json.loads(text) for _, _, text in results[3:]] == [
        item for item, _ in cases[3:]
    ]
    assert rows(
        parsed, "record_index", "year", "value", "country_name", "indicator_code"
    )[:3] == [
        (0, 2023, 1000.0, "Aland", "GVO"),
        (1, 7, None, "Aland", "GVO"),
        (2, 2020, -0.5, "", ""),
    ]


def test_required_key_with_null_value_counts_as_present(spark):
    json_records = [
        '{"doc_id":null,"title":""}',
        '{"Title":1,"doc_id":2}',
        '{"nested":{"doc_id":1}}',
        "[]",
        "null",
    ]
    valid, rejected = validate_required_keys(
        frame(spark, "n int, record string", list(enumerate(json_records))),
        ["title", "doc_id"],
    )
    assert rows(valid, "n", "missing_keys") == [(0, [])]
    assert rows(rejected, "n", "missing_keys") == [(1, ["title"])] + [
        (n, ["title", "doc_id"]) for n in (2, 3, 4)
    ]


def test_listing_pagination_stops_at_total_or_empty_page_or_page_limit(spark):
    documents = {"D": {"id": "1"}}
    pages = make_source_pages(
        spark,
        *[
            listing(1, make_listing_body(documents, 200), page_number)
            for page_number in (1, 2, 3)
        ],
        listing(2, make_listing_body(documents, 500)),
        listing(2, make_listing_body({}, 500), 2),
        listing(3, make_listing_body(None, 500)),
        listing(4, make_listing_body(documents, 101)),
        listing(5, make_listing_body(documents, None)),
        *[
            listing(n, body)
            for n, body in enumerate(
                [
                    "{}",
                    make_listing_body([]),
                    make_listing_body("{}"),
                    make_listing_body(""),
                    "[{}]",
                ],
                6,
            )
        ],
    )
    assert rows(
        fetches.get_fetch_outcomes(fetches.validate_listing_pages(pages)),
        "fetch_id",
        "outcome",
        "pages_read",
    ) == [
        (1, "ok", 2),
        (2, "ok", 2),
        (3, "ok", 1),
        (4, "missing_page", 1),
        (5, "ok", 1),
        *[(n, "bad_format", 0) for n in range(6, 11)],
    ]
    first_pages = fetches.validate_pagination(
        fetches.validate_listing_pages(pages, max_pages=1)
    ).valid
    assert rows(first_pages, "fetch_id", "page") == [(n, 1) for n in range(1, 6)]


def test_duplicate_entry_key_keeps_last_value(spark):
    body = '{"documents": {"a": {"id": "1"}, "b": "{\\"id\\": \\"2\\"}", "a": {"id": "3"}, "": null}}'
    assert rows(
        parse_listing_entries(spark, body).select(
            "entry_key", "is_object", records.extract_report_id()
        )
    ) == [
        ("", False, None),
        ("a", True, "3"),
        ("b", False, None),
    ]


def test_selects_first_non_empty_title_in_numeric_key_order(spark):
    cases = [
        ({"10": {"docna": "ten"}, "2": {"docna": "two"}}, "two"),
        ({"1": "one", "main": {"docna": "main"}, "0": "zero"}, "main"),
        ({"00": "zeros", "-1": "minus"}, "zeros"),
        (
            {
                "0": {"docna": ""},
                "1": {},
                "2": None,
                "3": 7,
                "004": '{"docna": "quoted"}',
                "5": "five",
            },
            '{"docna": "quoted"}',
        ),
        ({"0": 'a "b" \\ é\n'}, 'a "b" \\ é\n'),
        *[
            (titles, "shown")
            for titles in ({}, None, "plain", '{"0": "text"}', ["listed"])
        ],
    ]
    documents = {
        f"{n:02}": {"docna": titles, "display_title": "shown"}
        for n, (titles, _) in enumerate(cases)
    }
    reports = records.reports(
        parse_listing_entries(spark, make_listing_body(documents))
    )
    assert [title for _, title in rows(reports, "entry_key", "title")] == [
        title for _, title in cases
    ]


def test_topics_are_split_but_countries_are_not(spark):
    documents = {
        "a": {
            "theme": " Trade,,\N{NO-BREAK SPACE}Work\t, Trade",
            "count": "A,B",
            "docdt": "",
        },
        "b": {},
    }
    reports = records.reports(
        parse_listing_entries(spark, make_listing_body(documents))
    )
    assert rows(
        reports, "entry_key", "doc_id", "topics", "countries", "display_date"
    ) == [
        ("a", "", ["Trade", "Work", "Trade"], ["A,B"], ""),
        ("b", "", [], [], None),
    ]


@pytest.mark.parametrize(
    "countries, indicators, expected",
    [
        (None, None, 6),
        (["AAA", "aaa", "ZZZ"], None, 3),
        ([], None, 0),
        (None, [], 0),
        (["BBB"], ["B", "B"], 1),
    ],
)
def test_code_lists_filter_request_grid(spark, countries, indicators, expected):
    catalogs = make_catalogs(spark, ["AAA", "BBB"], ["A", "B", "C"]).limited_to(
        countries, indicators
    )
    assert fetches.build_request_grid(catalogs).count() == expected


def test_ingestion_overwrites_appends_or_skips_bronze_write(spark, lake):
    catalogs = make_catalogs(spark, ["AAA"], ["GVO"])
    pages = make_source_pages(
        spark,
        page(1, make_series_body([record("2019"), record("2020"), record("2020Q1")])),
        page(2, None, status=503),
        page(3, make_series_body([record("1999")]), country_code="ZZZ"),
    )
    ingestion.ingest_indicators(lake, pages, catalogs)
    assert rows(lake.observations.read(), "year") == [(2019,), (2020,)]
    assert rows(lake.side_output("failed_series_fetches").read()) == [
        (2, "http_error", 1)
    ]
    assert rows(
        lake.side_output("rejected_observations").read(), "record_index", "reason"
    ) == [(2, "bad_date")]

    ingestion.ingest_indicators(lake, pages, catalogs, SeriesScope(start_year=2020))
    ingestion.ingest_indicators(lake, pages, catalogs, SeriesScope(countries=[]))
    assert rows(lake.observations.read(), "year") == [(2020,)]
    ingestion.ingest_indicators(
        lake, pages, catalogs, SeriesScope(end_year=2019), append=True
    )
    assert rows(lake.observations.read(), "year") == [(2019,), (2020,)]


def test_report_scope_filters_by_topic_and_inclusive_dates(spark, lake):
    dates_by_id = {
        "1": "2020-12-31T23:00:00Z",
        "2": "2021-01-01T00:00:00Z",
        "3": "2020-01-01",
        "4": "2020",
    }
    documents = {
        doc_id: {"id": doc_id, "docdt": doc_date, "theme": "Trade"}
        for doc_id, doc_date in dates_by_id.items()
    }
    documents |= {
        "5": {"id": "5", "docdt": "2020-06-01", "theme": "Work"},
        "6": "withheld",
    }
    pages = make_source_pages(
        spark, listing(1, make_listing_body(documents)), listing(2, "{}")
    )
    scope = ReportScope(
        topic="Trade", start_date=date(2020, 1, 1), end_date=date(2020, 12, 31)
    )
    ingestion.ingest_reports(
        lake, pages, make_catalogs(spark, ["AAA"], []).countries, scope
    )
    assert rows(lake.reports.read(), "doc_id") == [("1",), ("3",)]
    assert rows(lake.side_output("rejected_entries").read(), "reason", "entry") == [
        ("not_object", '"withheld"')
    ]
    assert rows(lake.side_output("failed_listing_fetches").read()) == [
        (2, "bad_format", 1)
    ]


def test_write_partitioned_by_year_overwrites_all_partitions(spark, lake):
    def write_years(*years):
        bronze = frame(
            spark,
            schemas.OBSERVATIONS,
            [{"year": year, "ingested_at": at(1)} for year in years],
        )
        return [
            year
            for (year,) in rows(
                ingestion.write_partitioned_by_year(lake, bronze), "year"
            )
        ]

    assert [
        write_years(),
        write_years(2019, 2020, 2020),
        write_years(2021),
        write_years(),
    ] == [[], [2019, 2020, 2020], [2021], [2021]]


def test_load_catalogs_preserves_quotes_line_breaks_and_whitespace(lake, tmp_path):
    countries_csv = tmp_path / "countries.csv"
    indicators_csv = tmp_path / "indicators.csv"
    countries_csv.write_text(
        ",".join(schemas.COUNTRY_CATALOG.names) + '\nAAA,"Å, ""Old""", pad ,,"",TRUE\n',
        "utf-8",
    )
    indicators_csv.write_text(
        ",".join(schemas.INDICATOR_CATALOG.names) + '\n#1,n,s,c,%,f,"a\\\nb\\"\n',
        "utf-8",
    )
    catalogs = ingestion.load_catalogs(lake, str(countries_csv), str(indicators_csv))
    assert rows(catalogs.countries) == [
        ("AAA", 'Å, "Old"', " pad ", None, None, "TRUE")
    ]
    assert rows(catalogs.indicators, "indicator_code", "description") == [
        ("#1", "a\\\nb\\")
    ]

    with pytest.raises((PySparkException, Py4JJavaError)):
        ingestion.load_catalogs(lake, str(indicators_csv), str(countries_csv))
    assert lake.countries.read().count() == 1


def test_recursive_scan_skips_and_reports_only_unreadable_files(lake, tmp_path):
    root = tmp_path / "chunk files"
    assert rows(ingestion.scan_chunk_files(lake, str(root))) == []
    (root / "a" / "b").mkdir(parents=True)
    assert ingestion.scan_chunk_files(lake, str(root)).columns == schemas.CHUNKS.names

    chunk = pa.table({"chunk_id": ["1_0000"], "text": [" t "]})
    for name, content in {
        "top": chunk,
        "a/b/deep": chunk,
        "a/no rows": chunk.slice(0, 0),
    }.items():
        pq.write_table(content, root / f"{name}.parquet")
    (root / "a" / "broken.parquet").write_text("made up for the test: not Parquet")
    assert (
        rows(ingestion.scan_chunk_files(lake, str(root)), "chunk_id", "text")
        == [("1_0000", " t ")] * 2
    )
    unreadable_files = rows(lake.side_output("unreadable_chunk_files").read(), "path")
    assert [path.rsplit("/", 1)[1] for (path,) in unreadable_files] == [
        "broken.parquet"
    ]


@pytest.mark.parametrize("row_groups, damaged", [(1, 0), (3, 0), (3, 2)])
def test_file_with_valid_footer_and_corrupt_page_adds_no_rows(
    spark, lake, tmp_path, row_groups, damaged
):
    root = tmp_path / "bronze_chunks.parquet"
    root.mkdir()
    pq.write_table(
        pa.table({"chunk_id": ["sound_0000"], "text": ["t"]}), root / "sound.parquet"
    )
    chunks = pa.table(
        {
            "chunk_id": [f"1_{n:04}" for n in range(300)],
            "text": [f"text {n**5}" for n in range(300)],
        }
    )
    pq.write_table(chunks, root / "damaged.parquet", row_group_size=300 // row_groups)
    page_offset = (
        pq.read_metadata(root / "damaged.parquet")
        .row_group(damaged)
        .column(1)
        .data_page_offset
    )
    with open(root / "damaged.parquet", "r+b") as file:
        # Simulate corruption by overwriting the start of the data page.
        file.seek(page_offset)
        file.write(b"\xff" * 40)

    assert rows(ingestion.scan_chunk_files(lake, str(root)), "chunk_id") == [
        ("sound_0000",)
    ]
    ((path,),) = rows(lake.side_output("unreadable_chunk_files").read(), "path")
    assert path.endswith("/damaged.parquet")
    frame(spark, schemas.VECTOR_STORE, []).write.parquet(
        str(tmp_path / "vector_store.parquet")
    )
    assert rows(embeddings.embed_chunks(spark, str(tmp_path)), "ref_id") == [
        ("sound_0000",)
    ]
