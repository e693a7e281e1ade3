"""Queries that serve logged data API requests, one per endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from econlake.operators import browsing, star
from econlake.operators.serving import filter_requested_rows
from econlake.operators.silver import SERIES_KEY
from econlake.plans import serving, warehouse
from econlake.plans.lake import Lake
from econlake.queries.common import read_countries, read_facts
from econlake.sources.inputs import read_catalogs, read_input


def timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for each request's country and indicators, optionally filtered by year."""
    return serving.timeseries(
        Lake.scratch(spark),
        *_load_requests_and_facts(spark, data_dir, "timeseries", *SERIES_KEY)
    )


def bucketed_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts bucketed by series key and serve time-series requests without shuffling the facts."""
    lake = Lake.scratch(spark)
    warehouse.write_bucketed_facts(lake, read_facts(spark, data_dir))
    return serving.serve_bucketed_timeseries(lake, _requests(spark, data_dir))


def timeseries_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of facts per request for a year range, covering one country or all countries."""
    return serving.serve_ranges(
        Lake.scratch(spark),
        *_load_requests_and_facts(spark, data_dir, "range", "indicator_code")
    )


def range_requests_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of per-source facts and the total count per range request, optionally filtered by source."""
    lake = Lake.scratch(spark)
    bronze = read_input(spark, data_dir, "bronze_observations")
    warehouse.build_source_facts(lake, bronze, read_catalogs(spark, data_dir))
    return serving.source_ranges(
        lake,
        read_input(spark, data_dir, "range_requests"),
        read_countries(spark, data_dir),
    )


def lookup_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country for each request by exact code match."""
    return serving.serve_country_lookups(
        _requests(spark, data_dir), read_countries(spark, data_dir)
    )


def lookup_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the indicator for each request by exact code match."""
    return serving.serve_indicator_lookups(
        _requests(spark, data_dir), read_input(spark, data_dir, "indicator_catalog")
    )


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of countries and the total count per request, filtered by region and income group."""
    return serving.serve_country_listings(
        Lake.scratch(spark), _requests(spark, data_dir), read_countries(spark, data_dir)
    )


def list_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of indicators and the total count per request, filtered by category."""
    indicators = read_input(spark, data_dir, "indicator_catalog")
    return serving.serve_indicator_listings(
        Lake.scratch(spark), _requests(spark, data_dir), indicators
    )


def browse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated indicator codes and the total count for each search query and catalog filter combination."""
    indicators = read_input(spark, data_dir, "indicator_catalog")
    return browsing.build_all_pages(
        read_input(spark, data_dir, "search_requests"), indicators
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "serving_requests")


def _load_requests_and_facts(
    spark: SparkSession, data_dir: str, endpoint: str, *key_columns: str
) -> tuple[DataFrame, DataFrame]:
    requests = _requests(spark, data_dir).filter(col("endpoint") == endpoint)
    bronze = filter_requested_rows(
        read_input(spark, data_dir, "bronze_observations"), requests, key_columns
    )
    return requests, star.build_current_facts(bronze, read_catalogs(spark, data_dir))
