"""Check queries against hand-computed results on a small synthetic warehouse with nulls, empty values and ties."""

import pytest

from econlake import schemas
from econlake.operators.vector_table import INDICATOR_REF_TYPE
from econlake.queries import (
    analytics,
    audits,
    corpus,
    embeddings,
    questions,
    search,
    serving,
)
from tests.support import at, rows, vector, write_inputs


def table(schema, *partial_rows: tuple) -> list[dict]:
    """Build row dicts by mapping each tuple to the schema's leading columns."""
    return [dict(zip(schema.names, row)) for row in partial_rows]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("warehouse"),
        country_catalog=table(
            schemas.COUNTRY_CATALOG,
            ("AAA", "Aland", "North", "High", "TRUE", "0"),
            ("BBB",),
        ),
        indicator_catalog=table(
            schemas.INDICATOR_CATALOG,
            (
                "GVO",
                "Wool output",
                "s",
                "Trade",
                "Count",
                "A",
                "Output of wool, raw wool",
            ),
            ("HPL", None, "s", "", "%", "A", ""),
            ("WOL", "Wool, WOOL", "s", None, None, "A", "wool"),
        ),
        bronze_observations=table(
            schemas.OBSERVATIONS,
            ("AAA", "Aland", "GVO", "Output", 2020, 1.0, at(1), "api"),
            (" aaa", "Aland", "GVO", "Output", 2020, 4.0, at(1), "api"),
            ("AAA", "Aland", "GVO", "Output", 2020, None, at(1), "api"),
            ("AAA", "", "HPL", "Prices", 2020, 100.0, at(1), "api"),
            ("AAA", "Aland", "HPL", "Prices", 2026, 100.5, at(1), "api"),
            ("BBB", None, "GVO", None, 2020, -2.0, at(1), "api"),
            ("BBB", "Bland", "GVO", "Output", 2025, None, at(1), "api"),
            ("BBB", "Bland", "GVO", "Output", 1949, 1.0, at(1), "api"),
            ("BBB", "Bland", "", "Output", 2020, 1.0, at(1), "api"),
            *[(None, "Nowhere", "GVO", "Output", 2020, 1.0, at(1), "api")] * 2,
        ),
        bronze_reports=table(
            schemas.REPORTS,
            (
                "1",
                "Wool",
                "wool output",
                "2021-03-04",
                "Brief",
                "p",
                "t",
                ["Aland"],
                ["a", "a", "b", ""],
                "en",
                at(2),
            ),
            (
                "1",
                "Zinc",
                None,
                "2020-01-01",
                None,
                None,
                None,
                None,
                None,
                "en",
                at(2),
            ),
            (
                "2",
                None,
                None,
                "2021-12-31T23:00:00Z",
                None,
                None,
                None,
                ["Aland", None],
                None,
                "en",
                at(1),
            ),
            (
                "3",
                "Undated",
                None,
                "2021",
                None,
                None,
                None,
                ["Aland"],
                ["a"],
                "en",
                at(1),
            ),
            *[(None, "No id", None, None, None, None, None, None, None, "en", at(1))]
            * 2,
        ),
        bronze_chunks=table(
            schemas.CHUNKS,
            ("1_0000", "1", 0, 1, "b"),
            ("1_0000", "1", 0, 1, "a"),
            ("x",),
            *[("", "9")] * 2,
            (None,),
        ),
        vector_store=table(
            schemas.VECTOR_STORE,
            (INDICATOR_REF_TYPE, "HPL", vector(1)),
            (INDICATOR_REF_TYPE, "GVO", vector(2)),
        ),
        search_requests=table(
            schemas.SEARCH_REQUESTS,
            (1, "wool", 1),
            (2, "OUTPUT, wool wool"),
            (3, "wool output"),
            (4, "?!"),
            (5, None),
            (6, "BBB and AAA in 2025, 2026", 2, None, vector(1)),
            (7, "no country in 2020", 2, None, vector(1)),
        ),
        serving_requests=[
            {"request_id": 10 * endpoint_index + n, "endpoint": endpoint, "code": code}
            for endpoint_index, (endpoint, valid_code) in enumerate(
                [("country", "AAA"), ("indicator", "HPL")]
            )
            for n, code in enumerate([valid_code, valid_code.lower(), "", None])
        ],
    )


EXPECTED = {
    audits.check_not_null: (
        ["country_name", "null_columns"],
        [
            (None, ["country_name", "indicator_name"]),
            *[("Nowhere", ["country_code"])] * 2,
        ],
    ),
    audits.check_unique: (
        [],
        [
            ("bronze_chunks", "chunk_id", "", 2),
            ("bronze_chunks", "chunk_id", "1_0000", 2),
        ]
        + [("bronze_reports", "doc_id", "1", 2)],
    ),
    audits.check_unique_combination: (
        [],
        [(None, "GVO", 2020, 2, 1), ("AAA", "GVO", 2020, 3, 3)],
    ),
    audits.check_relationships: (
        ["column_name", "key_value", "row_count"],
        [("doc_id", "9", 2), ("indicator_code", "", 1), ("year", "1949", 1)],
    ),
    audits.check_value_ranges: (
        ["country_code", "year", "rule", "value"],
        [("AAA", 2026, "future_year", 100.5), ("AAA", 2026, "percent_range", 100.5)]
        + [("BBB", 2020, "negative_count", -2)],
    ),
    audits.reconcile_layers: (
        [],
        [
            (None, 2, 1, 1, 1, 0, 0, 0),
            ("AAA", 5, 2, 3, 0, 0, 0, 3),
            ("BBB", 4, 0, 4, 0, 1, 1, 2),
        ],
    ),
    serving.lookup_countries: (
        [],
        [
            (0, True, "AAA", "Aland", "North", "High", True, False),
            *((n, False, *[None] * 6) for n in (1, 2, 3)),
        ],
    ),
    serving.lookup_indicators: (
        [],
        [
            (10, True, "HPL", None, "", "%", ""),
            *((n, False, *[None] * 5) for n in (11, 12, 13)),
        ],
    ),
    embeddings.indicator_embedding_text: (
        ["model_input"],
        [
            ("Indicator: None\nCode: HPL\nCategory: N/A\nUnit: %",),
            (
                "Indicator: Wool output\nCode: GVO\nCategory: Trade\nUnit: Count\nDescription: Output of wool, raw wool",
            ),
            (
                "Indicator: Wool, WOOL\nCode: WOL\nCategory: N/A\nUnit: N/A\nDescription: wool",
            ),
        ],
    ),
    embeddings.chunk_embedding_text: (
        ["ref_id", "model_input"],
        [
            ("1_0000", "Document ID: 1\nChunk: 1/1\nContent: a"),
            ("x", "Document ID: unknown\nChunk: 1/1\nContent: "),
        ],
    ),
    analytics.economy_snapshot: (
        ["country_code", "year", "region", "gvo", "hpl", "rsp", "indicators_reported"],
        [
            ("AAA", 2020, "North", 4, 100, None, 2),
            ("AAA", 2026, "North", None, 100.5, None, 1),
            ("BBB", 2020, None, -2, None, None, 1),
            ("BBB", 2025, None, None, None, None, 0),
        ],
    ),
    analytics.region_income_rollup: (
        [
            "indicator_code",
            "level",
            "region",
            "income_group",
            "observations",
            "countries",
            "mean_value",
        ],
        [
            ("GVO", "all", None, None, 2, 2, 1),
            ("GVO", "income", None, None, 1, 1, -2),
            ("GVO", "income", None, "High", 1, 1, 4),
            ("GVO", "region", None, None, 1, 1, -2),
            ("GVO", "region", "North", None, 1, 1, 4),
            ("GVO", "region_income", None, None, 1, 1, -2),
            ("GVO", "region_income", "North", "High", 1, 1, 4),
            ("HPL", "all", None, None, 2, 1, 100.25),
            ("HPL", "income", None, "High", 2, 1, 100.25),
            ("HPL", "region", "North", None, 2, 1, 100.25),
            ("HPL", "region_income", "North", "High", 2, 1, 100.25),
        ],
    ),
    corpus.report_topic_trends: (
        [],
        [("Aland", 2021, "a", 1, 0.5), ("Aland", 2021, "b", 1, 0.5)],
    ),
    corpus.chunks_with_metadata: (
        ["chunk_id", "text", "has_report", "title"],
        [(None, None, False, None), *[("", None, False, None)] * 2]
        + [
            ("1_0000", "a", True, "Wool"),
            ("1_0000", "b", True, "Wool"),
            ("x", None, False, None),
        ],
    ),
    search.ranked_text_search: (
        [],
        [(1, "document", 1, "1", 2), (1, "indicator", 1, "GVO", 3)]
        + [
            (query_id, *hit)
            for query_id in (2, 3)
            for hit in [("document", 1, "1", 3), ("indicator", 1, "GVO", 5)]
        ],
    ),
    questions.hybrid_evidence: (
        [],
        [
            (6, 1, "BBB", None, "GVO", "Wool output", 2025, None, "Count"),
            (6, 2, "AAA", "Aland", "HPL", None, 2026, 100.5, "%"),
        ],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    columns, expected = EXPECTED[query]
    assert rows(query(spark, folder), *columns) == expected
