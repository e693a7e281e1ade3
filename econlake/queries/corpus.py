"""Queries for report metadata, full text and chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull

from econlake.operators import reports
from econlake.operators.chunking import ChunkingConfig, chunk_texts
from econlake.operators.vector_table import VECTOR_KEY, from_store
from econlake.plans import increments, ingestion, withdrawals
from econlake.plans.lake import NUM_PARTITIONS, Lake
from econlake.plans.refresh import index_reports
from econlake.queries.common import (
    OFFLINE_EMBEDDING,
    create_lake_with_vectors,
    read_reports,
)
from econlake.session import ensure_min_partitions
from econlake.sources.inputs import read_input
from econlake.sources.tables import write_concurrently


def build_silver_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each report, with its parsed publication date."""
    return read_reports(spark, data_dir)


def load_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its downloaded full text, or the reason the text is missing."""
    return reports.with_text(
        read_reports(spark, data_dir), read_input(spark, data_dir, "report_texts")
    )


def chunk_documents(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split documents into numbered, overlapping chunks, preferring paragraph or sentence boundaries."""
    return chunk_texts(
        ensure_min_partitions(read_input(spark, data_dir, "documents")), chunking
    )


def ingest_report_text(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Replace the stored chunks of every downloaded report and return the full chunk table."""
    lake = Lake.scratch(spark, chunks=read_input(spark, data_dir, "bronze_chunks"))
    ingestion.ingest_texts(
        lake,
        read_reports(spark, data_dir),
        read_input(spark, data_dir, "report_texts"),
        chunking,
    )
    return lake.chunks.read()


def index_report_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, chunk and embed the listed reports, and return the chunk and new vector counts per report."""
    source_pages, countries, downloads = (
        read_input(spark, data_dir, name)
        for name in ("source_pages", "country_catalog", "report_texts")
    )
    return index_reports(
        create_lake_with_vectors(spark, data_dir),
        source_pages,
        countries,
        downloads,
        OFFLINE_EMBEDDING,
    )


def refresh_report_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the searchable corpus from the downloaded texts and return the action applied to each chunk's vector."""
    lake = create_lake_with_vectors(
        spark, data_dir, chunks=read_input(spark, data_dir, "bronze_chunks")
    )
    downloads = read_input(spark, data_dir, "report_texts")
    actions = increments.refresh_report_corpus(
        lake, read_reports(spark, data_dir), downloads, OFFLINE_EMBEDDING
    )
    dimensions = array_size("embedding").alias("dimensions")
    actions_with_vectors = actions.join(lake.vectors.read(), VECTOR_KEY, "left")
    return actions_with_vectors.select(
        col("ref_id").alias("chunk_id"),
        "action",
        "model_input",
        dimensions,
        "embedding",
    )


def withdraw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus, delete reports removed upstream, and return deleted and remaining row counts per report."""
    lake = Lake.scratch(spark, NUM_PARTITIONS)
    input_names = ("bronze_reports", "bronze_chunks", "vector_store")
    metadata, chunks, vector_store = (
        read_input(spark, data_dir, name) for name in input_names
    )
    write_concurrently(
        [
            (lake.reports, metadata),
            (lake.chunks, chunks),
            (lake.vectors, from_store(vector_store)),
        ]
    )
    removed_counts = withdrawals.withdraw_gone_reports(
        lake, read_input(spark, data_dir, "report_texts")
    )
    removed_counts = removed_counts.withColumnsRenamed(
        {name: f"{name}_removed" for name in withdrawals.REPORT_TABLES}
    )
    remaining_counts = withdrawals.count_rows_per_report(
        lake.reports.read(), lake.chunks.read(), lake.vectors.read()
    )
    return (
        reports.current(metadata)
        .join(removed_counts, "doc_id", "left")
        .join(
            remaining_counts.withColumn(
                "rows_left", sum(map(col, withdrawals.REPORT_TABLES))
            ),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            isnotnull("metadata_removed").alias("withdrawn"),
            *removed_counts.columns[1:],
            "rows_left",
        )
        .fillna(0)
    )


def chunks_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored chunk with its report's title, type, date and countries."""
    return reports.enrich_chunks(
        read_input(spark, data_dir, "bronze_chunks"), read_reports(spark, data_dir)
    )


def report_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by country, publication year and topic, and compute each topic's share."""
    return reports.compute_topic_trends(read_reports(spark, data_dir))
