"""Queries for the Silver layer, the Gold star schema, and the jobs that publish it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from econlake.operators import bucketed, silver, star, vector_table
from econlake.plans import increments, warehouse
from econlake.plans.lake import Lake
from econlake.plans.refresh import RefreshPipeline
from econlake.queries.common import (
    OFFLINE_EMBEDDING,
    create_lake_with_vectors,
    read_countries,
    read_facts,
)
from econlake.sources.inputs import read_catalogs, read_input


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze observations with cleaned codes, names and source, without deduplicating."""
    return silver.clean(_read_bronze(spark, data_dir))


def build_silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver view: the most recently ingested clean row per country, indicator and year."""
    return warehouse.create_silver_view(_read_bronze(spark, data_dir))


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension, with a hashed surrogate key and boolean flags."""
    return read_countries(spark, data_dir)


def dim_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator dimension, with a hashed surrogate key."""
    return star.dim_indicators(read_input(spark, data_dir, "indicator_catalog"))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with the fact count for each year."""
    return star.count_facts_per_year(read_facts(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three dimensions and the fact table, and return the written facts."""
    gold = warehouse.build_gold(
        Lake.scratch(spark),
        _read_bronze(spark, data_dir),
        read_catalogs(spark, data_dir),
    )
    return gold.fact_economic_indicators


def build_source_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate a fact table that keeps each source's values, with period start and end dates."""
    return warehouse.build_source_facts(
        Lake.scratch(spark),
        _read_bronze(spark, data_dir),
        read_catalogs(spark, data_dir),
    )


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's fact for each indicator and country, even if its value is null."""
    latest_df = star.build_latest_facts(
        _read_bronze(spark, data_dir), read_catalogs(spark, data_dir)
    )
    return latest_df.select(*star.surrogate_keys(), "year", "value", "source")


def bucketed_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts bucketed by series, and return the latest fact per series without a shuffle."""
    return bucketed.latest_values(
        warehouse.write_bucketed_facts(Lake.scratch(spark), read_facts(spark, data_dir))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, and return the results of their 27 data quality checks."""
    lake = Lake.scratch(spark)
    warehouse.build_layers(
        lake, _read_bronze(spark, data_dir), read_catalogs(spark, data_dir)
    )
    return warehouse.check_quality(lake).report


def write_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, and return the row counts and per-column null counts collected at write time."""
    lake = Lake.scratch(spark)
    warehouse.build_layers(
        lake, _read_bronze(spark, data_dir), read_catalogs(spark, data_dir)
    )
    return warehouse.get_write_metrics(lake)


def export_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, export it to a serving store without quality checks, and return the exported row counts."""
    lake = Lake.scratch(spark)
    warehouse.build_gold(
        lake, _read_bronze(spark, data_dir), read_catalogs(spark, data_dir)
    )
    return warehouse.export_gold(lake, lake.serving_store())


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and publish it only if every data quality check passes."""
    lake = Lake.scratch(spark)
    return warehouse.publish(
        lake,
        lake.serving_store(),
        _read_bronze(spark, data_dir),
        read_catalogs(spark, data_dir),
    )


def merge_new_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, upsert the saved API responses into it, and return each observation with its merge action."""
    lake = Lake.scratch(spark, observations=_read_bronze(spark, data_dir))
    merged_df = warehouse.merge_fetch(
        lake,
        read_input(spark, data_dir, "source_pages"),
        read_catalogs(spark, data_dir),
    )
    return merged_df.select(
        *silver.FIGURE_KEY, "value", "source", "ingested_at", "action"
    )


def refresh_served_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema, apply the saved API responses incrementally, and return the changed facts."""
    bronze_df = _read_bronze(spark, data_dir)
    catalogs = read_catalogs(spark, data_dir)
    lake = Lake.scratch(spark, observations=bronze_df)
    store = lake.serving_store()
    warehouse.build_gold(lake, bronze_df, catalogs)
    warehouse.export_gold(lake, store)
    warehouse.export_latest_values(spark, store)
    return increments.refresh_served_facts(
        lake, store, read_input(spark, data_dir, "source_pages"), catalogs
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh (ingest, model, validate, export, embed) and return each table's row counts."""
    pipeline = _create_refresh(spark, data_dir)
    pipeline.run()
    return pipeline.summary()


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh before the fact export, resume it, and return the served facts with their vector counts."""
    pipeline = _create_refresh(spark, data_dir)
    pipeline.run(stop_before="export_facts")
    pipeline.run()
    vector_counts_df = (
        pipeline.lake.vectors.read()
        .filter(col("ref_type") == vector_table.INDICATOR_REF_TYPE)
        .groupBy(col("ref_id").alias("indicator_code"))
        .agg(count("*").alias("indicator_vectors"))
    )
    facts_df = warehouse.served_star(spark, pipeline.store).facts()
    joined_df = facts_df.join(vector_counts_df, "indicator_code", "left").fillna(
        {"indicator_vectors": 0}
    )
    return joined_df.select(*facts_df.columns, "indicator_vectors")


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_observations")


def _create_refresh(spark: SparkSession, data_dir: str) -> RefreshPipeline:
    lake = create_lake_with_vectors(spark, data_dir)
    pages_df = read_input(spark, data_dir, "source_pages")
    return RefreshPipeline(
        lake,
        lake.serving_store(),
        pages_df,
        read_catalogs(spark, data_dir),
        OFFLINE_EMBEDDING,
    )
