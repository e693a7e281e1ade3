"""Time series and cross-country analytics over the fact table."""

from pyspark.sql import DataFrame, SparkSession

from econlake.operators import comparisons, series
from econlake.plans import learning
from econlake.plans.lake import Lake
from econlake.queries.common import read_countries, read_facts


def timeseries_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each indicator into a year-by-country matrix for the ASEAN countries."""
    return comparisons.pivot_by_country(
        read_facts(spark, data_dir), read_countries(spark, data_dir).filter("is_asean")
    )


def economy_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row of headline indicators per country and year."""
    return comparisons.build_economy_snapshot(
        read_facts(spark, data_dir), read_countries(spark, data_dir)
    )


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries per indicator and year, including the primary country's value for comparison."""
    return comparisons.rank_countries(
        read_facts(spark, data_dir), read_countries(spark, data_dir)
    )


def region_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each indicator per decade by region, by income group, by both and overall."""
    return comparisons.rollup_by_region_and_income(
        read_facts(spark, data_dir), read_countries(spark, data_dir)
    )


def headline_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every indicator with each headline indicator."""
    return comparisons.compute_headline_correlations(read_facts(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year coverage, gaps and last non-null value of each series."""
    return series.compute_coverage(read_facts(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change, percentage growth and five-year moving average for each fact."""
    return series.compute_yearly_growth(read_facts(spark, data_dir))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing years between the first and last value of each series, and flag the filled rows."""
    return series.interpolate_gaps(read_facts(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next value of each series, using a model evaluated on each series' latest observed year."""
    return learning.forecast_series(Lake.scratch(spark), read_facts(spark, data_dir))
