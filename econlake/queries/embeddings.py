"""Queries that populate and maintain the vector table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from econlake.operators import vector_table
from econlake.operators.questions import deduplicate_questions
from econlake.operators.vector_table import VECTOR_KEY
from econlake.plans import ingestion, learning, vectors
from econlake.plans.lake import Lake
from econlake.queries.common import OFFLINE_EMBEDDING, create_lake_with_vectors
from econlake.sources.inputs import input_path, read_input


def indicator_embedding_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the embedding model's input text for each catalog indicator."""
    return vector_table.build_indicator_items(
        read_input(spark, data_dir, "indicator_catalog")
    )


def chunk_embedding_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the embedding model's input text for each stored chunk."""
    return vector_table.build_chunk_items(read_input(spark, data_dir, "bronze_chunks"))


def pending_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of indicators and chunks that have no vector yet, without incurring any model calls."""
    return vector_table.find_pending_items(
        _load_embedding_items(spark, data_dir),
        read_input(spark, data_dir, "vector_store"),
    ).select(VECTOR_KEY)


def embed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every catalog indicator that has no vector and return the new vectors."""
    items = indicator_embedding_text(spark, data_dir)
    return _with_dimensions(
        vectors.embed_missing(
            create_lake_with_vectors(spark, data_dir), items, OFFLINE_EMBEDDING
        )
    )


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every readable stored chunk that has no vector and return the new vectors."""
    lake = create_lake_with_vectors(spark, data_dir)
    chunks = ingestion.scan_chunk_files(lake, input_path(data_dir, "bronze_chunks"))
    return _with_dimensions(
        vectors.embed_missing(
            lake, vector_table.build_chunk_items(chunks), OFFLINE_EMBEDDING
        )
    )


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a query vector for each logged question, or the reason it could not be embedded."""
    questions = deduplicate_questions(read_input(spark, data_dir, "chat_log"))
    return vectors.embed_questions(Lake.scratch(spark), questions, OFFLINE_EMBEDDING)


def reembed_outdated_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed every vector produced by a different model and return the updated rows as stored."""
    lake = create_lake_with_vectors(spark, data_dir)
    reembedded = vectors.embed_outdated(
        lake, _load_embedding_items(spark, data_dir), OFFLINE_EMBEDDING
    ).drop("embedding")
    model = vector_table.extract_model_name("metadata").alias("model")
    return reembedded.join(lake.vectors.read(), VECTOR_KEY).select(
        *VECTOR_KEY, "model_input", model, "created_at", "embedding"
    )


def upsert_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending vector writes and return the full table with the action applied to each key."""
    lake = create_lake_with_vectors(spark, data_dir)
    previous_vectors = lake.vectors.read()
    upserted = vectors.upsert(lake, read_input(spark, data_dir, "vector_writes"))
    return vector_table.with_action(lake.vectors.read(), previous_vectors, upserted)


def prune_orphan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete vectors whose indicator or chunk no longer exists, and return a `removed` flag for every vector."""
    indicators = read_input(spark, data_dir, "indicator_catalog")
    chunks = read_input(spark, data_dir, "bronze_chunks")
    return vectors.prune_orphans(
        create_lake_with_vectors(spark, data_dir), indicators, chunks
    )


def classify_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each indicator's category with a classifier trained on the vectors of labelled indicators."""
    vector_store = read_input(spark, data_dir, "vector_store")
    indicators = read_input(spark, data_dir, "indicator_catalog")
    return learning.classify_indicators(Lake.scratch(spark), vector_store, indicators)


def _load_embedding_items(spark: SparkSession, data_dir: str) -> DataFrame:
    indicators = read_input(spark, data_dir, "indicator_catalog")
    chunks = read_input(spark, data_dir, "bronze_chunks")
    return vector_table.build_all_items(indicators, chunks)


def _with_dimensions(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(
        *VECTOR_KEY, "model_input", size("embedding").alias("dimensions"), "embedding"
    )
