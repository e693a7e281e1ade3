"""Fetch data from the upstream APIs on executors. Every attempt is recorded as a row, including failures."""

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    sequence,
    url_encode,
    xxhash64,
)
from pyspark.sql.types import StructType

from econlake import schemas
from econlake.operators import fetches
from econlake.operators.star import FIRST_YEAR, LAST_YEAR
from econlake.retries import RetryPolicy
from econlake.session import materialize
from econlake.sources.http import Transport, is_transient_error, send

# Fields requested from the report listing endpoint.
LISTING_FIELDS = (
    "id,docna,display_title,abstract,docdt,docty,pdfurl,txturl,count,theme,lang"
)

# Cap each batch at this multiple of the pages already fetched, in case the reported page count is far too high.
_BATCH_GROWTH_FACTOR = 16
_RESPONSE_FIELDS = [
    schemas.SOURCE_PAGES[name] for name in ("attempt", "fetched_at", "status", "body")
]
_RESPONSE_TYPES = (pa.int32(), pa.timestamp("us", "UTC"), pa.int32(), pa.string())


@dataclass(frozen=True)
class Fetcher:
    """Rate-limited API client. The rate limit applies to the whole job and is split across its `connections`."""

    transport: Transport = send
    requests_per_second: float = 10
    connections: int = 5
    retry: RetryPolicy = RetryPolicy(attempts=4, first_wait=1)

    def series(
        self,
        base_url: str,
        requests: DataFrame,
        start_year: int | None = None,
        end_year: int | None = None,
    ) -> DataFrame:
        """Fetch all pages of the planned series requests. An omitted year leaves that end of the range unbounded."""
        year_range = (
            f"{start_year or FIRST_YEAR}:{end_year or LAST_YEAR}"
            if start_year or end_year
            else None
        )
        url = _build_url(
            concat(lit(base_url.rstrip("/")), "path"),
            format="json",
            date=year_range,
            page=col("page"),
        )
        return self._follow_pages(
            requests, fetches.SERIES_ENDPOINT, url, fetches.series_pages
        )

    def listings(
        self,
        base_url: str,
        countries: DataFrame,
        topic: str | None = None,
        start_date: date | None = None,
        end_date: date | None = None,
        max_pages: int | None = None,
    ) -> DataFrame:
        """Fetch each country's report listing. An omitted date leaves that end of the range unbounded."""
        since = f"{start_date}T00:00:00Z" if start_date else "*"
        until = f"{end_date}T23:59:59Z" if end_date else "*"
        url = _build_url(
            lit(base_url),
            format="json",
            rows=fetches.REPORTS_PER_PAGE,
            os=(col("page").cast("long") - 1) * fetches.REPORTS_PER_PAGE,
            fl=LISTING_FIELDS,
            countcode=col("country_code"),
            topic=topic,
            docdt=f"[{since} TO {until}]" if start_date or end_date else None,
        )
        requests = countries.select(
            "country_code", lit(None).cast("string").alias("indicator_code")
        )
        return self._follow_pages(
            requests,
            fetches.REPORTS_ENDPOINT,
            url,
            lambda pages: fetches.validate_listing_pages(pages, max_pages=max_pages),
        )

    def texts(self, reports: DataFrame) -> DataFrame:
        """Download each distinct, non-empty `txt_url` once."""
        urls = reports.select("txt_url").filter(col("txt_url") != "").distinct()
        return self._get(urls.withColumn("url", col("txt_url"))).select(
            schemas.DOWNLOADS.names
        )

    def _follow_pages(
        self,
        requests: DataFrame,
        endpoint: str,
        url: Column,
        parse_pages: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Paginate in batches: fetch every first page, then the further pages they report, until none remain."""
        fetch_id = xxhash64(lit(uuid.uuid4().hex), "country_code", "indicator_code")
        requests = requests.withColumns(
            {"fetch_id": fetch_id, "endpoint": lit(endpoint)}
        )
        pending_df = requests.withColumn("page", lit(1))
        page_batches = []
        while not (page_batches and pending_df.isEmpty()):
            page_batches.append(
                self._get(pending_df.withColumn("url", url)).select(
                    schemas.SOURCE_PAGES.names
                )
            )
            incomplete_df = (
                fetches.get_latest_attempts(parse_pages(page_batches[-1]))
                .groupBy("fetch_id")
                .agg(
                    F.max("page").alias("read"),
                    F.min("announced").alias("announced"),
                    bool_and("more").alias("more"),
                )
                .filter("more")
            )
            end_page = greatest(
                ceil(least("announced", col("read") * _BATCH_GROWTH_FACTOR)).cast(
                    "int"
                ),
                col("read") + 1,
            )
            next_pages_df = incomplete_df.select(
                "fetch_id", explode(sequence(col("read") + 1, end_page)).alias("page")
            )
            pending_df = requests.join(next_pages_df, "fetch_id")
        return reduce(DataFrame.unionByName, page_batches)

    def _get(self, requests: DataFrame) -> DataFrame:
        """Request each row's `url` and return one row per attempt, materialized to prevent refetching."""
        transport = self.transport
        retry = self.retry
        interval = self.connections / self.requests_per_second

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_request_at = time.monotonic()
            for request in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                for attempt in range(1, retry.attempts + 1):
                    backoff = retry.wait_after(attempt - 1) if attempt > 1 else 0
                    time.sleep(max(next_request_at - time.monotonic(), backoff))
                    next_request_at = time.monotonic() + interval
                    status, body = transport(request["url"][0].as_py())
                    response = zip(
                        (attempt, datetime.now(timezone.utc), status, body),
                        _RESPONSE_TYPES,
                    )
                    columns = request.columns + [
                        pa.array([value], arrow_type) for value, arrow_type in response
                    ]
                    yield pa.record_batch(columns, names=schema.names)
                    if not is_transient_error(status):
                        break

        schema = StructType([*requests.schema, *_RESPONSE_FIELDS])
        return materialize(
            requests.repartition(self.connections, "url").mapInArrow(
                fetch_partition, schema
            ),
            "responses",
        )


def _build_url(base_url: Column, **query_params: Column | str | int | None) -> Column:
    """Build a URL with an encoded query string, omitting parameters that are None."""
    pairs = [
        concat(lit(f"{name}="), url_encode(lit(value).cast("string")))
        for name, value in query_params.items()
    ]
    return concat(base_url, lit("?"), concat_ws("&", *pairs))
