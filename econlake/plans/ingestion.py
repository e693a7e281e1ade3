"""Ingest catalogs, API responses and report texts into the lake."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit

from econlake import schemas
from econlake.functions.dates import parse_date_prefix
from econlake.operators import fetches, records, reports
from econlake.operators.chunking import ChunkingConfig, chunk_texts
from econlake.operators.star import Catalogs, filter_by_codes
from econlake.operators.validation import all_not_null, split_by_reason, validate
from econlake.plans.lake import Lake
from econlake.session import materialize
from econlake.sources.catalog_files import read_catalog
from econlake.sources.parquet_files import scan_glob, scan_recursive
from econlake.sources.tables import write_concurrently
from econlake.sources.upstream import Fetcher


@dataclass(frozen=True)
class SeriesScope:
    """Filters on the observations to fetch or ingest. None means no filter; an empty code list matches nothing."""

    countries: Sequence[str] | None = None
    indicators: Sequence[str] | None = None
    start_year: int | None = None
    end_year: int | None = None


@dataclass(frozen=True)
class ReportScope:
    """Filters on the reports to fetch or ingest. None means no filter; `max_pages` applies per listing."""

    countries: Sequence[str] | None = None
    topic: str | None = None
    start_date: date | None = None
    end_date: date | None = None
    max_pages: int | None = None


def load_catalogs(lake: Lake, countries_csv: str, indicators_csv: str) -> Catalogs:
    """Overwrite both stored catalogs with the contents of their CSV files."""
    countries = read_catalog(lake.spark, countries_csv, schemas.COUNTRY_CATALOG)
    indicators = read_catalog(lake.spark, indicators_csv, schemas.INDICATOR_CATALOG)
    write_concurrently([(lake.countries, countries), (lake.indicators, indicators)])
    return lake.catalogs()


def fetch_series(
    lake: Lake,
    base_url: str,
    catalogs: Catalogs,
    scope: SeriesScope = SeriesScope(),
    fetcher: Fetcher = Fetcher(),
    failed_only: bool = False,
) -> DataFrame:
    """Fetch the series in scope, or only those whose last fetch failed; save and return the responses."""
    scoped_catalogs = catalogs.limited_to(scope.countries, scope.indicators)
    requests = (
        fetches.build_refetch_plan(lake.saved_pages.read(), scoped_catalogs)
        if failed_only
        else fetches.build_request_grid(scoped_catalogs)
    )
    pages = fetcher.series(base_url, requests, scope.start_year, scope.end_year)
    lake.saved_pages.append(pages)
    return pages


def fetch_reports(
    lake: Lake,
    base_url: str,
    countries: DataFrame,
    scope: ReportScope = ReportScope(),
    fetcher: Fetcher = Fetcher(),
) -> tuple[DataFrame, DataFrame]:
    """Fetch the listings in scope and their linked texts from the live API; save and return both."""
    scoped_countries = filter_by_codes(countries, "country_code", scope.countries)
    pages = fetcher.listings(
        base_url,
        scoped_countries,
        scope.topic,
        scope.start_date,
        scope.end_date,
        scope.max_pages,
    )
    lake.saved_pages.append(pages)
    valid_pages = fetches.validate_pagination(
        fetches.validate_listing_pages(pages, max_pages=scope.max_pages)
    ).valid
    downloads = fetcher.texts(
        records.reports(fetches.explode_listing_entries(valid_pages))
    )
    lake.downloads.append(downloads)
    return pages, downloads


def ingest_indicators(
    lake: Lake,
    saved_pages: DataFrame,
    catalogs: Catalogs,
    scope: SeriesScope = SeriesScope(),
    append: bool = False,
    label: str | None = None,
) -> DataFrame:
    """Ingest saved series responses as Bronze observations, and return the ingested rows.

    Bronze is overwritten unless `append` is set, and is left unchanged if there are no rows. Failed fetches
    and invalid records go to the side outputs `failed_series_fetches` and `rejected_observations`.
    """
    scoped_catalogs = catalogs.limited_to(scope.countries, scope.indicators)
    pages, failed_fetches = fetches.validate_pagination(
        fetches.series_pages(saved_pages, scoped_catalogs)
    )
    parsed_df = materialize(
        records.observations(fetches.explode_series_records(pages)), "records"
    )
    valid_df = split_by_reason(parsed_df).valid.filter(
        _is_in_range(col("year"), scope.start_year, scope.end_year)
    )
    side_outputs = [
        (lake.side_output("failed_series_fetches"), failed_fetches),
        (
            lake.side_output("rejected_observations"),
            records.rejected_records(parsed_df),
        ),
    ]
    write_concurrently(
        (
            side_outputs
            if valid_df.isEmpty()
            else [(lake.observations, valid_df), *side_outputs]
        ),
        append,
        label,
    )
    return valid_df.select(schemas.OBSERVATIONS.names)


def ingest_reports(
    lake: Lake,
    saved_pages: DataFrame,
    countries: DataFrame,
    scope: ReportScope = ReportScope(),
) -> DataFrame:
    """Overwrite Bronze report metadata from the saved listings, and return the ingested rows.

    Bronze is left unchanged if there are no rows. Failed fetches and invalid entries go to the
    side outputs `failed_listing_fetches` and `rejected_entries`.
    """
    scoped_countries = filter_by_codes(countries, "country_code", scope.countries)
    pages, failed_fetches = fetches.validate_pagination(
        fetches.validate_listing_pages(saved_pages, scoped_countries, scope.max_pages)
    )
    valid_df, rejected_df = split_by_reason(
        materialize(records.reports(fetches.explode_listing_entries(pages)), "entries")
    )
    valid_df = valid_df.filter(
        _is_in_range(
            parse_date_prefix("display_date"), scope.start_date, scope.end_date
        )
    )
    if scope.topic:
        valid_df = valid_df.filter(array_contains("topics", scope.topic))
    side_outputs = [
        (lake.side_output("failed_listing_fetches"), failed_fetches),
        (
            lake.side_output("rejected_entries"),
            rejected_df.select("fetch_id", "page", "entry_key", "reason", "entry"),
        ),
    ]
    write_concurrently(
        side_outputs
        if valid_df.isEmpty()
        else [(lake.reports, valid_df), *side_outputs]
    )
    return valid_df.select(schemas.REPORTS.names)


def ingest_texts(
    lake: Lake,
    current_reports: DataFrame,
    downloads: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Replace the stored chunks of every report that has text, and return the new chunks.

    Other reports keep their existing chunks, and are written to `reports_without_text` with the reason.
    """
    texts = reports.with_text(current_reports, downloads)
    has_text = col("outcome") == "ok"
    missing_texts = texts.filter(~has_text).select(
        "doc_id", "txt_url", col("outcome").alias("reason")
    )
    raw_chunks = materialize(report_chunks(texts.filter(has_text), chunking), "chunks")
    valid_chunks, rejected_chunks = validate(
        raw_chunks, missing_field=all_not_null(schemas.REQUIRED_CHUNK_COLUMNS)
    )
    write_concurrently(
        [
            (lake.side_output("reports_without_text"), missing_texts),
            (lake.side_output("rejected_chunks"), rejected_chunks),
        ]
    )
    lake.chunks.append(valid_chunks)
    return valid_chunks


def report_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Split report texts into rows for the chunk table."""
    return chunk_texts(texts, chunking).withColumn(
        "source", lit(records.REPORTS_SOURCE)
    )


def scan_chunk_files(lake: Lake, root: str) -> DataFrame:
    """Read chunks from all files under `root`, recording unreadable files in `unreadable_chunk_files`."""
    chunks, unreadable_files = scan_recursive(lake.spark, root, schemas.CHUNKS)
    lake.side_output("unreadable_chunk_files").replace(unreadable_files)
    return chunks


def write_partitioned_by_year(lake: Lake, observations: DataFrame) -> DataFrame:
    """Overwrite the year-partitioned copy of Bronze, unless the input is empty, and return the stored table."""
    table = lake.observations_by_year
    if not observations.isEmpty():
        # Rebalancing keeps the file count per year low while still splitting skewed years.
        table.replace(observations.hint("rebalance", "year"))
    if not table.exists():
        return table.read()
    return scan_glob(lake.spark, table.folders()[0], "year=*", schemas.OBSERVATIONS)


def _is_in_range(value: Column, low: object, high: object) -> Column:
    meets_lower_bound = lit(True) if low is None else value >= lit(low)
    return (
        meets_lower_bound if high is None else meets_lower_bound & (value <= lit(high))
    )
