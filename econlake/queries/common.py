"""Input loaders and model configs shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from econlake.models.embedders import HashingEmbedder
from econlake.models.text import CitationStubModel
from econlake.operators import reports, star, vector_table
from econlake.operators.inference import GenerationConfig, EmbeddingConfig
from econlake.plans.lake import Lake
from econlake.sources.inputs import read_catalogs, read_input

# The embedder is an offline stub for the model expected to produce the stored vectors, so it uses that model's name.
OFFLINE_EMBEDDING = EmbeddingConfig(HashingEmbedder(name="text-model-4"))
OFFLINE_GENERATION = GenerationConfig(CitationStubModel())


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current facts from Bronze, keyed by country code, indicator code and year."""
    return star.build_current_facts(
        read_input(spark, data_dir, "bronze_observations"),
        read_catalogs(spark, data_dir),
    )


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from the country catalog."""
    return star.dim_countries(read_input(spark, data_dir, "country_catalog"))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each report."""
    return reports.current(read_input(spark, data_dir, "bronze_reports"))


def create_lake_with_vectors(
    spark: SparkSession, data_dir: str, **initial_tables: DataFrame
) -> Lake:
    """Create a scratch lake whose vector table is seeded from the input vector store without copying it."""
    return Lake.scratch(
        spark,
        vectors=vector_table.from_store(read_input(spark, data_dir, "vector_store")),
        **initial_tables
    )
