"""Build, validate and publish the Silver and Gold layers."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from econlake import schemas
from econlake.operators import bucketed, quality, silver, star
from econlake.operators.star import Catalogs, Star
from econlake.plans.ingestion import SeriesScope, ingest_indicators
from econlake.plans.lake import Lake
from econlake.session import materialize, create_empty_df, run_concurrently
from econlake.sources.counted_tables import CountedTable
from econlake.sources.serving_stores import ServingStore, cast_to_serving_types
from econlake.sources.tables import write_concurrently

SILVER_VIEW = "silver_observations"


class DataQualityError(RuntimeError):
    """Raised when a table fails its data quality checks and is not published."""


class QualityResult(NamedTuple):
    """A data quality report and its number of failed checks."""

    report: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        """Whether all checks passed, so downstream stages can run."""
        return self.failed_checks == 0


def create_silver_view(bronze: DataFrame) -> DataFrame:
    """Register Silver as the `silver_observations` temp view over Bronze, and return it."""
    return _register_silver_view(silver.observations(bronze))


def build_gold(lake: Lake, bronze: DataFrame, catalogs: Catalogs) -> Star:
    """Overwrite the four Gold tables, and return the persisted tables."""
    create_silver_view(bronze)
    return _overwrite_gold(
        lake, star.build(bronze, catalogs, datetime.now(timezone.utc))
    )


def build_layers(lake: Lake, bronze: DataFrame, catalogs: Catalogs) -> Star:
    """Like `build_gold`, but persist Silver first and register the view over that table, for jobs that reread Silver."""
    lake.built_silver.replace(silver.observations(bronze))
    silver_df = _register_silver_view(lake.built_silver.read())
    return _overwrite_gold(
        lake, star.build_from_silver(silver_df, catalogs, datetime.now(timezone.utc))
    )


def check_quality(lake: Lake, silver_df: DataFrame | None = None) -> QualityResult:
    """Run all data quality checks on Silver and the built Gold tables, and write the report to `quality_report`.

    Null counts come from metrics collected at write time. `silver_df` defaults to the last built Silver table.
    """
    counted_tables = get_built_tables(lake) if silver_df is None else lake.gold
    null_counts = {name: table.counts().nulls for name, table in counted_tables.items()}
    silver_df = lake.built_silver.read() if silver_df is None else silver_df
    lake.side_output("quality_report").replace(
        quality.run_warehouse_tests(silver_df, lake.star(), null_counts)
    )
    return read_last_quality_result(lake)


def get_built_tables(lake: Lake) -> dict[str, CountedTable]:
    """Return the tables that `build_layers` writes, keyed by name."""
    return {quality.SILVER_TABLE: lake.built_silver, **lake.gold}


def get_write_metrics(lake: Lake) -> DataFrame:
    """Return the write-time `row_count` and `null_count` for each column of the built tables, without scanning them.

    `passed` is false for a `required` column that contains a null.
    """
    counts = {name: table.counts() for name, table in get_built_tables(lake).items()}
    metrics = [
        (name, column, row_count, null_count, column in quality.NOT_NULL_COLUMNS[name])
        for name, (row_count, null_counts) in counts.items()
        for column, null_count in null_counts.items()
    ]
    report_columns = (
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "required",
    )
    report = lake.spark.createDataFrame(
        pa.table(dict(zip(report_columns, zip(*metrics))))
    )
    return report.withColumn("passed", ~col("required") | (col("null_count") == 0))


def built_rows(lake: Lake, column: str) -> DataFrame:
    """Return row counts for the built tables like `count_table_rows`, but without scanning them."""
    counts = {
        name: table.counts().rows for name, table in get_built_tables(lake).items()
    }
    return lake.spark.createDataFrame(
        pa.table({"table_name": list(counts), column: list(counts.values())})
    )


def write_bucketed_facts(lake: Lake, facts: DataFrame) -> DataFrame:
    """Overwrite the copy of the fact table that is bucketed by series, and return the persisted table."""
    lake.series_facts.replace(facts.select(bucketed.series_key(), "*"))
    return lake.series_facts.read()


def require_tests_passed(lake: Lake, output_name: str, report: DataFrame) -> None:
    """Write a data quality report as a side output, and raise `DataQualityError` if any check failed."""
    lake.side_output(output_name).replace(report)
    if not lake.side_output(output_name).read().filter(~col("passed")).isEmpty():
        raise DataQualityError(f"see the side output {output_name}")


def build_source_facts(lake: Lake, bronze: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Overwrite the per-source fact table if it passes its quality checks, and return the persisted table."""
    facts = materialize(star.source_facts(bronze, catalogs), "source-facts")
    dimensions = star.build(bronze, catalogs, datetime.now(timezone.utc))
    grain = (*schemas.SERVING_KEYS[schemas.FACT_TABLE], "source_system")
    require_tests_passed(
        lake,
        "source_facts_report",
        quality.fact_report("source_facts", facts, dimensions, grain),
    )
    lake.source_facts.replace(facts)
    return lake.source_facts.read()


def read_last_quality_result(lake: Lake) -> QualityResult:
    """Read the result of the most recent data quality run."""
    report = lake.side_output("quality_report").read()
    return QualityResult(report, report.filter(~col("passed")).count())


def export_gold(
    lake: Lake, store: ServingStore, table_names: Sequence[str] = Star._fields
) -> DataFrame:
    """Overwrite serving tables with the lake's Gold tables, and return each `row_count` as read back from the store.

    An empty table is `skipped`, leaving its previous serving copy in place.
    The latest-values table, if it exists, is refreshed along with the fact table.
    """
    store.create_schema()

    def export_table(name: str) -> DataFrame:
        df = lake.gold[name].read()
        if not lake.gold[name].counts().rows:
            return df
        store.replace(name, cast_to_serving_types(df))
        return store.read(name)

    exported_dfs = run_concurrently(
        lake.spark, *(partial(export_table, name) for name in table_names)
    )
    if (
        schemas.FACT_TABLE in table_names
        and store.read(schemas.LATEST_TABLE) is not None
    ):
        export_latest_values(lake.spark, store)
    row_counts = count_table_rows(dict(zip(table_names, exported_dfs)), "row_count")
    return row_counts.withColumn("skipped", col("row_count") == 0)


def export_latest_values(spark: SparkSession, store: ServingStore) -> None:
    """Write the latest served fact of each series to a separate serving table."""
    store.replace(
        schemas.LATEST_TABLE,
        cast_to_serving_types(served_star(spark, store).latest_values()),
    )


def publish(
    lake: Lake, store: ServingStore, bronze: DataFrame, catalogs: Catalogs
) -> DataFrame:
    """Build Gold and export it only if all quality checks pass; return the built and served row counts."""
    build_layers(lake, bronze, catalogs)
    quality_result = check_quality(lake)
    if quality_result.passed:
        export_gold(lake, store)
    status_columns = {
        "failed_checks": lit(quality_result.failed_checks),
        "published": lit(quality_result.passed),
    }
    served_counts = count_table_rows(
        served_star(lake.spark, store)._asdict(), "served_rows"
    )
    return (
        built_rows(lake, "built_rows")
        .withColumns(status_columns)
        .join(served_counts, "table_name")
    )


def served_star(spark: SparkSession, store: ServingStore) -> Star:
    """Read the Gold tables from the serving store, using an empty DataFrame for any that was never exported."""
    tables = {name: store.read(name) for name in Star._fields}
    return Star(
        *(
            create_empty_df(spark, schemas.GOLD[name]) if df is None else df
            for name, df in tables.items()
        )
    )


def merge_fetch(
    lake: Lake,
    saved_pages: DataFrame,
    catalogs: Catalogs,
    scope: SeriesScope = SeriesScope(),
    label: str | None = None,
) -> DataFrame:
    """Append new responses to Bronze and upsert them into the Silver table; return Silver with its changes classified.

    A missing Silver table is first backfilled from all of Bronze. After that only the batch is
    written. The merge is idempotent, and repeating it with the same `label` writes nothing.
    """
    if (
        not lake.silver.exists()
        and (bronze := lake.read_input("bronze_observations")) is not None
    ):
        lake.silver.replace(silver.observations(bronze))
    before = lake.silver.read()
    ingested = ingest_indicators(
        lake, saved_pages, catalogs, scope, append=True, label=label
    )
    batch = materialize(silver.observations(ingested), "silver-batch")
    lake.silver.append(batch, label)
    return silver.classify_changes(before, lake.silver.read(), batch)


def count_table_rows(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Return one row per table with its `table_name` and row count."""
    counts = (
        df.select(lit(name).alias("table_name"), count("*").alias(column))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _register_silver_view(silver_df: DataFrame) -> DataFrame:
    view_df = silver_df.drop("ingested_at")
    view_df.createOrReplaceTempView(SILVER_VIEW)
    return view_df


def _overwrite_gold(lake: Lake, gold_tables: Star) -> Star:
    write_concurrently(
        [(lake.gold[name], df) for name, df in gold_tables._asdict().items()]
    )
    return lake.star()
