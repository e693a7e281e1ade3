"""Data profiling for Bronze observations. All profiles use map-side aggregation, so key skew adds no cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from econlake import schemas
from econlake.functions.dates import SECONDS_PER_HOUR, period_start
from econlake.operators import silver
from econlake.operators.star import Catalogs, is_in_calendar
from econlake.operators.validation import all_not_null


def by_year(bronze: DataFrame) -> DataFrame:
    """Compute exact per-year statistics on raw Bronze data, used to reconcile a copy with its source."""
    return bronze.groupBy("year").agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_values"),
        count_distinct("country_code").alias("country_spellings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def profile_by_hour_and_source(bronze: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Count rows and data quality issues per UTC ingestion hour and source.

    Rows are pre-aggregated by series before the catalog lookup.
    """
    series_counts = (
        silver.clean(bronze)
        .groupBy(
            period_start("ingested_at", SECONDS_PER_HOUR).alias("window_start"),
            "source",
            *silver.SERIES_KEY
        )
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_values"),
            count_if(~all_not_null([*silver.SERIES_KEY, *silver.NAME_COLUMNS])).alias(
                "null_fields"
            ),
            count_if(~is_in_calendar()).alias("outside_years"),
        )
    )
    unknown_count = when(col("known_country") & col("known_indicator"), 0).otherwise(
        col("row_count")
    )
    return add_up_hours(
        catalogs.mark_known(series_counts).withColumn("unknown_codes", unknown_count)
    )


def add_up_hours(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one row per hour and source."""
    hour_col, source_col, *measure_cols = schemas.HOURLY_LOADS.names
    return counts.groupBy(hour_col, source_col).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def estimate_distinct_counts(bronze: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate the number of distinct indicators and (indicator, year) pairs per country using theta sketches.

    A sketch retains the 2**`lg_nom_entries` smallest hashes, so it is exact up to that cardinality and
    has a standard error of 0.8% above it (at the default of 14). Row order and duplicates do not affect it.
    """

    def approx_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), lg_nom_entries)
        )

    return (
        silver.clean(bronze.filter(all_not_null(silver.SERIES_KEY)))
        .groupBy("country_code")
        .agg(
            count("*").alias("row_count"),
            approx_distinct("indicator_code").alias("approx_indicators"),
            approx_distinct("indicator_code", "year").alias("approx_figures"),
        )
    )


def estimate_value_quantiles(bronze: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each indicator's exact min and max and its approximate p01, p50 and p99 (rank error 1/`accuracy`)."""
    quantiles = percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    return (
        silver.clean(bronze.filter(all_not_null(["indicator_code", "value"])))
        .groupBy("indicator_code")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            quantiles[0].alias("p01"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p99"),
            F.max("value").alias("max_value"),
        )
    )
