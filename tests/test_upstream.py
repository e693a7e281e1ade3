"""Tests for upstream fetching, using in-process stub transports with synthetic URLs and responses."""

import io
import json
from datetime import date
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from econlake.plans import ingestion
from econlake.plans.ingestion import ReportScope, SeriesScope
from econlake.retries import RetryPolicy
from econlake.sources.http import send
from econlake.sources.upstream import Fetcher
from tests.support import make_catalogs, frame, rows

FAST_FETCH_OPTIONS = {
    "requests_per_second": 10_000,
    "connections": 2,
    "retry": RetryPolicy(attempts=4, first_wait=0),
}


def test_fetch_series_reads_all_pages_and_records_failures(spark, lake):
    def transport(url):
        parsed_url = urlsplit(url)
        params = dict(parse_qsl(parsed_url.query))
        assert params["date"] == "2000:2030"
        code = parsed_url.path.removeprefix("/v2/country/AAA/indicator/")
        status = {"LONG": 200, "BUSY": 429, "GONE": 404, "MUTE": None}[code]
        return status, json.dumps(
            [{"pages": 20}, [{"date": 2000 + int(params["page"])}]]
        )

    catalogs = make_catalogs(spark, ["AAA", "BBB"], ["LONG", "BUSY", "GONE", "MUTE"])
    scope = SeriesScope(countries=["AAA"], start_year=2000)
    ingestion.fetch_series(
        lake,
        "https://api.example/v2/",
        catalogs,
        scope,
        Fetcher(transport, **FAST_FETCH_OPTIONS),
    )
    pages_df = lake.saved_pages.read()
    assert rows(pages_df.groupBy("indicator_code").count()) == [
        ("BUSY", 4),
        ("GONE", 1),
        ("LONG", 20),
        ("MUTE", 4),
    ]
    assert rows(ingestion.ingest_indicators(lake, pages_df, catalogs), "year") == [
        (year,) for year in range(2001, 2021)
    ]

    healthy_fetcher = Fetcher(lambda url: (200, "[{}, null]"), **FAST_FETCH_OPTIONS)
    for expected in ([("BUSY",), ("GONE",), ("MUTE",)], []):
        retried_df = ingestion.fetch_series(
            lake,
            "https://api.example/v2",
            catalogs,
            fetcher=healthy_fetcher,
            failed_only=True,
        )
        assert rows(retried_df, "indicator_code") == expected


def test_fetch_reports_respects_max_pages_and_deduplicates_downloads(spark, lake):
    def transport(url):
        if url.endswith(".txt"):
            return 200, f"The text at {url}"
        params = dict(parse_qsl(urlsplit(url).query))
        assert (params["topic"], params["docdt"]) == (
            "Trade & Work",
            "[* TO 2021-03-04T23:59:59Z]",
        )
        documents = {
            "a": {
                "id": params["os"],
                "txturl": f"https://reports.example/{params['os']}.txt",
            },
            "b": {"txturl": ""},
        }
        return 200, json.dumps({"total": 500, "documents": documents})

    scope = ReportScope(topic="Trade & Work", end_date=date(2021, 3, 4), max_pages=2)
    countries_df = make_catalogs(spark, ["AAA", "BBB"], []).countries
    ingestion.fetch_reports(
        lake,
        "https://reports.example/list",
        countries_df,
        scope,
        Fetcher(transport, **FAST_FETCH_OPTIONS),
    )
    assert rows(lake.saved_pages.read(), "country_code", "page") == [
        ("AAA", 1),
        ("AAA", 2),
        ("BBB", 1),
        ("BBB", 2),
    ]
    assert rows(lake.downloads.read(), "txt_url") == [
        (f"https://reports.example/{n}.txt",) for n in (0, 100)
    ]


def test_requests_respect_rate_limit(spark):
    reports_df = frame(
        spark, "txt_url string", [(f"https://reports.example/{n}",) for n in range(6)]
    )
    downloads_df = Fetcher(
        lambda url: (200, ""), requests_per_second=20, connections=1
    ).texts(reports_df)
    timestamps = [fetched_at for (fetched_at,) in rows(downloads_df, "fetched_at")]
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= 0.24


def test_default_retry_policy_uses_exponential_backoff():
    retry = Fetcher().retry
    assert [retry.wait_after(attempt) for attempt in range(1, retry.attempts)] == [
        1,
        2,
        4,
    ]


@pytest.mark.parametrize(
    "error, expected",
    [
        (
            HTTPError(
                "https://api.example",
                429,
                "slow down",
                Message(),
                io.BytesIO("é".encode()),
            ),
            (429, "é"),
        ),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_send_converts_errors_to_responses(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert send("https://api.example") == expected


def test_send_rejects_non_http_and_malformed_urls():
    assert send(f"file://{__file__}") == send("http://[") == (None, None)
