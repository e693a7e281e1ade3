"""Growth, coverage and gap interpolation for each time series.

The input facts have at most one row per series and calendar year, so every window partition is small.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    try_divide,
    when,
)

from econlake.operators.silver import FIGURE_KEY, SERIES_KEY


def compute_yearly_growth(facts: DataFrame) -> DataFrame:
    """Compute each fact's absolute and percentage year-over-year change, and its trailing five-year mean."""
    value, window = col("value"), _series_window()
    previous_value = when(
        lag("year").over(window) == col("year") - 1, lag(value).over(window)
    )
    return facts.select(
        *FIGURE_KEY,
        value,
        (value - previous_value).alias("yearly_change"),
        try_divide(100 * (value - previous_value), F.abs(previous_value)).alias(
            "growth_pct"
        ),
        avg(value).over(window.rangeBetween(-4, 0)).alias("mean_5y"),
    )


def compute_coverage(facts: DataFrame) -> DataFrame:
    """Summarize each series: its range of reported years, its last value and the gaps within that range."""
    reported_year = when(isnotnull("value"), col("year"))
    previous_reported_year = F.max(reported_year).over(
        _series_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_before = reported_year - coalesce(previous_reported_year + 1, reported_year)
    return (
        facts.withColumn("gap", gap_before)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("fact_rows"),
            count("value").cast("int").alias("reported_years"),
            F.min(reported_year).alias("first_year"),
            F.max(reported_year).alias("last_year"),
            max_by("value", reported_year).alias("last_value"),
            (F.max(reported_year) - F.min(reported_year) + 1 - count("value"))
            .cast("int")
            .alias("missing_years"),
            F.max("gap").alias("longest_gap"),
        )
    )


def interpolate_gaps(facts: DataFrame) -> DataFrame:
    """Return one row per year of each series' reported range, with gaps linearly interpolated and marked `filled`."""
    segments = facts.filter(isnotnull("value")).select(
        *SERIES_KEY,
        col("year").alias("from_year"),
        col("value").alias("from_value"),
        coalesce(lead("year").over(_series_window()) - col("year"), lit(1)).alias(
            "span"
        ),
        (lead("value").over(_series_window()) - col("value")).alias("rise"),
    )
    step = col("step")
    interpolated = col("from_value") + col("rise") * step / col("span")
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    ).select(
        *SERIES_KEY,
        (col("from_year") + step).alias("year"),
        when(step == 0, col("from_value")).otherwise(interpolated).alias("value"),
        (step > 0).alias("filled"),
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("year")
