"""Queries that ingest saved API responses into the Bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from econlake.operators import fetches, profiles, records
from econlake.operators.validation import validate_required_keys
from econlake.plans import ingestion
from econlake.plans.lake import Lake
from econlake.session import materialize
from econlake.sources.inputs import read_catalogs, read_input


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one request per catalog country and indicator pair, with that series' last ingestion time."""
    return fetches.build_request_grid(
        read_catalogs(spark, data_dir),
        read_input(spark, data_dir, "bronze_observations"),
    )


def series_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each series fetch so that failures can be retried."""
    return fetches.get_fetch_outcomes(
        fetches.series_pages(read_input(spark, data_dir, "source_pages"))
    )


def report_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each report listing fetch so that failures can be retried."""
    return fetches.get_fetch_outcomes(
        fetches.validate_listing_pages(read_input(spark, data_dir, "source_pages"))
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retry request for every catalog series whose latest fetch failed."""
    return fetches.build_refetch_plan(
        read_input(spark, data_dir, "source_pages"), read_catalogs(spark, data_dir)
    )


def extract_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw JSON records and their source positions from every complete fetch of a catalog series."""
    pages = fetches.series_pages(
        read_input(spark, data_dir, "source_pages"), read_catalogs(spark, data_dir)
    )
    return fetches.explode_series_records(fetches.validate_pagination(pages).valid)


def extract_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw entries from every complete report listing for a catalog country."""
    source_pages = read_input(spark, data_dir, "source_pages")
    countries = read_input(spark, data_dir, "country_catalog")
    pagination_result = fetches.validate_pagination(
        fetches.validate_listing_pages(source_pages, countries)
    )
    entries = fetches.explode_listing_entries(
        Lake.scratch(spark).admit(pagination_result, "failed_listing_fetches")
    )
    return entries.select(
        "fetch_id",
        "page",
        "entry_key",
        "is_object",
        records.extract_report_id().alias("doc_id"),
        "entry",
    )


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw record on a valid series page for missing required keys."""
    pages = fetches.get_valid_series_pages(read_input(spark, data_dir, "source_pages"))
    valid, rejected = validate_required_keys(
        materialize(fetches.explode_series_records(pages), "records"),
        records.SERIES_KEYS,
    )
    validation_results = valid.withColumn("is_valid", lit(True)).unionByName(
        rejected.withColumn("is_valid", lit(False))
    )
    return validation_results.select(
        "fetch_id", "page", "record_index", "is_valid", "missing_keys"
    )


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that cannot be parsed as observations, with source position and rejection reason."""
    quarantine = Lake.scratch(spark).side_output("rejected_observations")
    quarantine.replace(
        records.rejected_records(
            records.observations(extract_observations(spark, data_dir))
        )
    )
    return quarantine.read()


def ingest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved series responses and return the resulting Bronze observations table."""
    lake = Lake.scratch(spark)
    ingestion.ingest_indicators(
        lake,
        read_input(spark, data_dir, "source_pages"),
        read_catalogs(spark, data_dir),
    )
    return lake.observations.read()


def ingest_report_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved report listings and return the resulting Bronze report metadata table."""
    lake = Lake.scratch(spark)
    source_pages = read_input(spark, data_dir, "source_pages")
    countries = read_input(spark, data_dir, "country_catalog")
    ingestion.ingest_reports(lake, source_pages, countries)
    return lake.reports.read()


def land_bronze_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze partitioned by year, then read it back and profile each partition."""
    bronze = read_input(spark, data_dir, "bronze_observations")
    return profiles.by_year(
        ingestion.write_partitioned_by_year(Lake.scratch(spark), bronze)
    )
