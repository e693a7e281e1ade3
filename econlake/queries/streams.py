"""Backfill queries that replay an input table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from econlake import schemas
from econlake.plans.lake import Lake
from econlake.queries.common import (
    OFFLINE_GENERATION,
    create_lake_with_vectors,
    read_facts,
    read_reports,
)
from econlake.session import materialize
from econlake.sources.inputs import read_catalogs, read_input
from econlake.streaming.feeds import replay
from econlake.streaming.jobs import StreamingJobs

_OBSERVATION_COLUMNS = [
    name for name in schemas.OBSERVATIONS.names if name != "ingested_at"
]


def stream_ingest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed source pages and return the observations from fetches whose pages are all valid."""
    lake = Lake.scratch(spark)
    source_pages = _replay_input(spark, data_dir, "source_pages")
    StreamingJobs(lake).ingest_indicators(
        source_pages, read_catalogs(spark, data_dir)
    ).awaitTermination()
    return lake.streamed_observations()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed observations, including late-arriving and revised records, and return the silver table."""
    lake = Lake.scratch(spark)
    StreamingJobs(lake).upsert_silver(
        _replay_input(spark, data_dir, "bronze_observations")
    ).awaitTermination()
    return lake.silver.read().select(*_OBSERVATION_COLUMNS, "ingested_at")


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each series, updated incrementally from streamed observations."""
    lake = Lake.scratch(spark)
    bronze = _replay_input(spark, data_dir, "bronze_observations")
    StreamingJobs(lake).track_latest_values(
        bronze, read_catalogs(spark, data_dir)
    ).awaitTermination()
    return lake.latest_values.read().select(_OBSERVATION_COLUMNS)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and data quality issues in streamed observations by hour and source."""
    lake = Lake.scratch(spark)
    bronze = _replay_input(spark, data_dir, "bronze_observations")
    StreamingJobs(lake).monitor_loads(
        bronze, read_catalogs(spark, data_dir)
    ).awaitTermination()
    return lake.hourly_loads.read()


def stream_report_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk streamed report downloads and return the chunks of each report's latest version."""
    lake = Lake.scratch(spark)
    downloads = _replay_input(spark, data_dir, "report_texts")
    StreamingJobs(lake).chunk_reports(
        downloads, read_reports(spark, data_dir)
    ).awaitTermination()
    return lake.chunks.read()


def stream_vector_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed writes into the vector table and return the inserted or updated rows."""
    lake = create_lake_with_vectors(spark, data_dir)
    StreamingJobs(lake).upsert_vectors(
        _replay_input(spark, data_dir, "vector_writes")
    ).awaitTermination()
    return (
        lake.vectors.read()
        .filter(isnotnull("write_id"))
        .select(*schemas.VECTOR_STORE.names, "write_id")
    )


def stream_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one answer for each valid question in the streamed chat log."""
    lake = Lake.scratch(spark)
    chat_log = _replay_input(spark, data_dir, "chat_log")
    indicators = read_input(spark, data_dir, "indicator_catalog")
    facts = materialize(read_facts(spark, data_dir), "facts")
    StreamingJobs(lake).answer_questions(
        chat_log, indicators, facts, OFFLINE_GENERATION
    ).awaitTermination()
    return lake.answers.read().drop("prompt")


def stream_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replies that cite each indicator per day in the streamed chat log."""
    lake = Lake.scratch(spark)
    chat_log = _replay_input(spark, data_dir, "chat_log")
    StreamingJobs(lake).count_citations(
        chat_log, read_input(spark, data_dir, "indicator_catalog")
    ).awaitTermination()
    return lake.daily_citations.read()


def _replay_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(read_input(spark, data_dir, table_name))
