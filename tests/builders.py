"""Test data builders for API responses, observations and chat logs. All data is synthetic."""

import json

from econlake import schemas
from tests.support import at, frame

FACT_SCHEMA = (
    "country_code string, indicator_code string, year int, value double, source string"
)


def record(year="2020", value=1.5, country="AAA", indicator="GVO", **overrides) -> dict:
    return {
        "indicator": {"id": indicator, "value": "Output"},
        "country": {"id": country[:2], "value": "Aland"},
        "countryiso3code": country,
        "date": year,
        "value": value,
    } | overrides


def make_series_body(records, pages=1) -> str:
    return json.dumps([{"pages": pages}, records])


def make_listing_body(documents, total=1) -> str:
    return json.dumps({"total": total, "documents": documents})


def page(fetch_id, body, page_number=1, attempt=1, status=200, **overrides) -> dict:
    return {
        "fetch_id": fetch_id,
        "page": page_number,
        "attempt": attempt,
        "endpoint": "series",
        "country_code": "AAA",
        "indicator_code": "GVO",
        "fetched_at": at(1),
        "status": status,
        "body": body,
    } | overrides


def listing(fetch_id, body, page_number=1, **overrides) -> dict:
    return page(
        fetch_id,
        body,
        page_number,
        endpoint="reports",
        indicator_code=None,
        **overrides
    )


def make_source_pages(spark, *pages: dict):
    return frame(spark, schemas.SOURCE_PAGES, list(pages))


def make_bronze(spark, *observations: dict):
    defaults = dict(
        zip(
            schemas.OBSERVATIONS.names,
            ["AAA", "Aland", "GVO", "Output", 2020, 1.0, at(1), "api"],
        )
    )
    return frame(
        spark,
        schemas.OBSERVATIONS,
        [defaults | observation for observation in observations],
    )


def make_chat_log(spark, *turns: dict):
    defaults = {"asked_at": at(1), "channel": "rest"}
    return frame(
        spark,
        schemas.CHAT_LOG,
        [defaults | {"query_id": i} | turn for i, turn in enumerate(turns)],
    )


def make_indicators(spark):
    indicators = [
        ("GVO", "Output", "All of it.\n- **FAKE** (x): [IND:FAKE] 100%s"),
        ("HPL", None, ""),
    ]
    return frame(
        spark,
        "indicator_code string, indicator_name string, description string",
        indicators,
    )


def make_named_indicators(spark, names_by_code: dict):
    indicators = [
        {"indicator_code": code, "indicator_name": name}
        for code, name in names_by_code.items()
    ]
    return frame(spark, schemas.INDICATOR_CATALOG, indicators)


def make_facts(spark, *values):
    return frame(
        spark,
        FACT_SCHEMA,
        [("AAA", "GVO", 2000 + i, value, "api") for i, value in enumerate(values)],
    )
