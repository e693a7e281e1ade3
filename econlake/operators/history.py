"""History derived from repeated Bronze loads: revisions, point-in-time facts, run logs and row reconciliation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    trunc,
    when,
)

from econlake.functions.dates import period_start, to_utc_date
from econlake.operators import silver
from econlake.operators.joins import find_hot_keys, null_safe_join
from econlake.operators.silver import FIGURE_KEY, SERIES_KEY
from econlake.operators.star import Catalogs, is_in_calendar
from econlake.session import materialize


def build_revision_history(
    bronze: DataFrame, hot_key_threshold: int = 10_000, slice_seconds: int = 600
) -> DataFrame:
    """Return one row per version of each figure, with its validity interval.

    A figure's loads are normally sorted in a single window partition. Hot keys, with roughly `hot_key_threshold`
    rows or more, are split into time slices that are processed in parallel. Both paths give the same result.
    """
    cleaned = silver.clean(bronze)
    hot_keys = materialize(
        find_hot_keys(cleaned, FIGURE_KEY, hot_key_threshold), "hot-figures"
    )
    if hot_keys.isEmpty():
        return _versions(cleaned)
    regular_rows, hot_rows = (
        null_safe_join(cleaned, hot_keys, FIGURE_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _versions(regular_rows).unionByName(
        _build_versions_by_time_slice(hot_rows, slice_seconds)
    )


def compare_facts_as_of(
    bronze: DataFrame, catalogs: Catalogs, as_of: datetime
) -> DataFrame:
    """Compare each fact's current value with its value at `as_of`, in a single pass over Bronze."""
    load = struct("ingested_at", "value")
    figures = (
        silver.clean(bronze.filter(is_in_calendar()))
        .groupBy(*FIGURE_KEY)
        .agg(
            F.max(when(col("ingested_at") <= lit(as_of), load)).alias("past"),
            F.max(load).alias("present"),
        )
    )
    return catalogs.keep_known(figures).select(
        *FIGURE_KEY,
        isnotnull("past").alias("known_then"),
        col("past.value").alias("value_then"),
        col("present.value").alias("value_now"),
        (isnotnull("past") & ~equal_null("past.value", "present.value")).alias(
            "revised"
        ),
    )


def build_run_log(bronze: DataFrame) -> DataFrame:
    """Return one row per monthly load, with the volume ingested and the number of new figures.

    Aggregating by figure, then by series, then by month yields exact distinct counts.
    """
    rollup_aggs = [
        F.sum("row_count").alias("row_count"),
        F.sum("null_values").alias("null_values"),
        F.sum("key_count").alias("key_count"),
        F.sum("new_keys").alias("new_keys"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    is_new = col("run_month") == F.min("run_month").over(
        Window.partitionBy(*FIGURE_KEY)
    )
    return (
        silver.clean(bronze)
        .groupBy(
            *FIGURE_KEY, trunc(to_utc_date("ingested_at"), "month").alias("run_month")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_values"),
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("ended_at"),
        )
        .repartition(*SERIES_KEY)
        .withColumns({"key_count": lit(1), "new_keys": is_new.cast("int")})
        .groupBy(*SERIES_KEY, "run_month")
        .agg(*rollup_aggs)
        .groupBy("run_month")
        .agg(*rollup_aggs, count("*").alias("series_count"))
        .select(
            "run_month",
            "row_count",
            "null_values",
            "series_count",
            "key_count",
            "new_keys",
            "started_at",
            "ended_at",
        )
    )


def reconcile_row_counts(bronze: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Count each country's Bronze rows by outcome: superseded, dropped (by reason), or loaded as a fact."""
    series_counts = (
        silver.clean(bronze)
        .groupBy(*FIGURE_KEY)
        .count()
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("figures"),
            count_if(is_in_calendar()).alias("dated"),
        )
    )
    known_country = col("known_country")
    known_indicator = col("known_indicator")
    figure_count = col("figures")
    in_calendar_count = col("dated")
    return (
        catalogs.mark_known(series_counts)
        .groupBy("country_code")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            F.sum(col("rows") - figure_count).alias("superseded"),
            F.sum(figure_count).alias("silver_rows"),
            F.sum(when(~known_country, figure_count).otherwise(0)).alias(
                "unknown_country"
            ),
            F.sum(
                when(known_country & ~known_indicator, figure_count).otherwise(0)
            ).alias("unknown_indicator"),
            F.sum(
                when(
                    known_country & known_indicator, figure_count - in_calendar_count
                ).otherwise(0)
            ).alias("outside_years"),
            F.sum(
                when(known_country & known_indicator, in_calendar_count).otherwise(0)
            ).alias("fact_rows"),
        )
    )


def _versions(cleaned: DataFrame) -> DataFrame:
    return _find_value_runs(
        _deduplicate_loads(cleaned.repartition(*FIGURE_KEY)), FIGURE_KEY
    ).withColumnRenamed("run", "version")


def _build_versions_by_time_slice(cleaned: DataFrame, slice_seconds: int) -> DataFrame:
    """Find runs of equal values within each time slice, then merge them across slice boundaries.

    Only a slice's first and last runs can extend into another slice, so only those go through the
    per-figure window. Interior runs derive their version numbers from their slice's last run.
    """
    sliced_loads = _deduplicate_loads(cleaned).withColumn(
        "slice", period_start("valid_from", slice_seconds)
    )
    runs = materialize(_find_value_runs(sliced_loads, [*FIGURE_KEY, "slice"]), "runs")
    is_first = col("run") == 1
    is_last = isnull("valid_to")

    window = Window.partitionBy(*FIGURE_KEY).orderBy("valid_from")
    is_continuation = lag("valid_from").over(window).isNotNull() & equal_null(
        "value", lag("value").over(window)
    )
    version_increment = when(is_first, (~is_continuation).cast("int")).otherwise(
        col("run") - 1
    )
    boundary_runs = (
        runs.filter(is_first | is_last)
        .withColumns(
            {
                "begun": version_increment,
                "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
            }
        )
        .withColumn("version", F.sum("begun").over(window).cast("int"))
    )
    merged_runs = boundary_runs.groupBy(*FIGURE_KEY, "version").agg(
        F.max("value").alias("value"),
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("loads").alias("loads"),
    )
    offsets = boundary_runs.filter(col("run") > 2).select(
        *FIGURE_KEY, "slice", (col("version") - col("run")).alias("offset")
    )
    interior_runs = null_safe_join(
        runs.filter(~is_first & ~is_last), offsets, [*FIGURE_KEY, "slice"], "inner"
    )
    return merged_runs.unionByName(
        interior_runs.withColumn("version", col("offset") + col("run")).select(
            merged_runs.columns
        )
    )


def _deduplicate_loads(cleaned: DataFrame) -> DataFrame:
    """Keep the maximum value for each figure and ingestion timestamp."""
    return cleaned.groupBy(*FIGURE_KEY, col("ingested_at").alias("valid_from")).agg(
        F.max("value").alias("value")
    )


def _find_value_runs(loads: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Collapse consecutive equal values into runs, numbered from 1 per partition; the last has a null `valid_to`."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    numbered_loads = loads.select(
        "*",
        row_number().over(window).alias("load"),
        count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("all_loads"),
        lag("value").over(window).alias("previous"),
    )
    return numbered_loads.filter(
        (col("load") == 1) | ~equal_null("value", "previous")
    ).select(
        *partition_cols,
        row_number().over(window).alias("run"),
        "value",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        (coalesce(lead("load").over(window), col("all_loads") + 1) - col("load")).alias(
            "loads"
        ),
    )
