"""Data quality checks, profiling and history queries over ingested data."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from econlake import schemas
from econlake.operators import history, profiles, quality, silver, star
from econlake.queries.common import read_facts
from econlake.sources.inputs import read_catalogs, read_input

ID_COLUMNS = {
    "country_catalog": "country_code",
    "indicator_catalog": "indicator_code",
    "bronze_reports": "doc_id",
    "bronze_chunks": "chunk_id",
}
START_OF_2025 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze observations with a null in a required column."""
    return quality.find_null_violations(
        _read_bronze(spark, data_dir), schemas.REQUIRED_OBSERVATION_COLUMNS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate identifiers in the catalogs, reports and chunks."""
    return quality.union_check_results(
        {
            (table, column): quality.find_duplicate_values(
                read_input(spark, data_dir, table), column
            )
            for table, column in ID_COLUMNS.items()
        }
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys in Bronze, and report whether their values conflict."""
    return quality.find_duplicate_keys(
        silver.clean(_read_bronze(spark, data_dir)), silver.FIGURE_KEY, "value"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys: the codes and years of observations, and the report ids of chunks."""
    catalogs = read_catalogs(spark, data_dir)
    observations = silver.clean(_read_bronze(spark, data_dir))
    parents = {
        "country_code": catalogs.countries,
        "indicator_code": catalogs.indicators,
        "year": star.dim_dates(spark),
    }
    checks = {
        ("bronze_observations", column): quality.find_orphan_values(
            observations, parent, column
        )
        for column, parent in parents.items()
    }
    chunks = read_input(spark, data_dir, "bronze_chunks")
    reports = read_input(spark, data_dir, "bronze_reports")
    return quality.union_check_results(
        checks
        | {
            ("bronze_chunks", "doc_id"): quality.find_orphan_values(
                chunks, reports, "doc_id"
            )
        }
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose value is out of range for their unit, or whose year was in the future at ingestion time."""
    return quality.find_range_violations(
        read_facts(spark, data_dir), read_input(spark, data_dir, "indicator_catalog")
    )


def check_chunk_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of each report's stored chunks, to identify reports that need re-chunking."""
    return quality.chunk_integrity(read_input(spark, data_dir, "bronze_chunks"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each observation with its validity interval."""
    return history.build_revision_history(_read_bronze(spark, data_dir))


def facts_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = START_OF_2025
) -> DataFrame:
    """Compare each fact's value as of `instant` with its current value."""
    return history.compare_facts_as_of(
        _read_bronze(spark, data_dir), read_catalogs(spark, data_dir), instant
    )


def ingestion_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows ingested and new keys added by each monthly load."""
    return history.build_run_log(_read_bronze(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from Bronze to the fact table, by country."""
    return history.reconcile_row_counts(
        _read_bronze(spark, data_dir), read_catalogs(spark, data_dir)
    )


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct indicators and observation keys per country in Bronze."""
    return profiles.estimate_distinct_counts(_read_bronze(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each indicator's ingested values, for use as bounds in range checks."""
    return profiles.estimate_value_quantiles(_read_bronze(spark, data_dir))


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_observations")
