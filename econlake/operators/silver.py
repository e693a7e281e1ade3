"""Silver observations: Bronze data cleaned and deduplicated to one row per country, indicator and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    equal_null,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from econlake.functions.text import normalize_code
from econlake.operators.joins import KeyFilter, null_safe_join
from econlake.operators.ranking import first_per_group
from econlake.session import materialize

SERIES_KEY = ("country_code", "indicator_code")
FIGURE_KEY = (*SERIES_KEY, "year")
NAME_COLUMNS = ("country_name", "indicator_name")


def clean(bronze: DataFrame) -> DataFrame:
    """Trim spaces from codes, names and source, and uppercase the codes. No rows are dropped."""
    codes = {name: normalize_code(name) for name in SERIES_KEY}
    labels = {name: trim(name) for name in (*NAME_COLUMNS, "source")}
    return bronze.withColumns(codes | labels)


def newest_per_figure(cleaned: DataFrame) -> DataFrame:
    """Keep the most recently ingested row per `FIGURE_KEY`, even if its value is null."""
    return first_per_group(cleaned, FIGURE_KEY, _deduplication_order(cleaned))


def get_latest_per_source(cleaned: DataFrame) -> DataFrame:
    """Keep the latest row per `FIGURE_KEY` and source; `is_current` marks the one that `newest_per_figure` keeps."""
    row_number = F.row_number().over(
        Window.partitionBy(*FIGURE_KEY).orderBy(*_deduplication_order(cleaned))
    )
    return first_per_group(
        cleaned, [*FIGURE_KEY, "source"], _deduplication_order(cleaned)
    ).withColumn("is_current", row_number == 1)


def latest_per_series(cleaned: DataFrame) -> DataFrame:
    """Keep the current row for each series' latest year, even if its value is null."""
    return first_per_group(
        cleaned, SERIES_KEY, [desc("year"), *_deduplication_order(cleaned)]
    )


def observations(bronze: DataFrame) -> DataFrame:
    """Clean and deduplicate Bronze observations into Silver rows, keeping their ingestion timestamps."""
    return newest_per_figure(clean(bronze))


def classify_changes(
    before: DataFrame, after: DataFrame, batch: DataFrame
) -> DataFrame:
    """Label each Silver row `after` a batch merge with its `action`: 'inserted', 'revised' or 'unchanged'.

    Only keys in the batch are compared, and only rows in the batch's series are shuffled.
    """
    series_filter = KeyFilter.of(batch, SERIES_KEY)
    before = series_filter.near(before)
    batch_keys = batch.select(*FIGURE_KEY, lit(True).alias("touched"))
    existing = null_safe_join(before, batch_keys, FIGURE_KEY, "left_semi").select(
        *FIGURE_KEY, struct("value").alias("stored")
    )
    action = (
        when(col("touched") & isnull("stored"), "inserted")
        .when(col("touched") & ~equal_null("value", "stored.value"), "revised")
        .otherwise("unchanged")
    )
    previous_values = materialize(
        null_safe_join(batch_keys, existing, FIGURE_KEY, "left"), "former-values"
    )
    classified = null_safe_join(
        series_filter.near(after), previous_values, FIGURE_KEY, "left"
    ).select(*after.columns, action.alias("action"))
    return classified.unionByName(
        series_filter.far(after).withColumn("action", lit("unchanged"))
    )


def _deduplication_order(cleaned: DataFrame) -> list[Column]:
    """Order latest first, with tie-breakers that make deduplication independent of row order and partitioning.

    The name columns come last, so callers that do not need them can drop them before the shuffle.
    """
    tie_breakers = [
        name for name in ("source", *NAME_COLUMNS) if name in cleaned.columns
    ]
    return [
        desc("ingested_at"),
        desc_nulls_last("value"),
        *map(asc_nulls_last, tie_breakers),
    ]
