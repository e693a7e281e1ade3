"""Readers for the input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from econlake import schemas
from econlake.operators.star import Catalogs
from econlake.session import MAX_PARTITION_BYTES_KEY, apply_default_settings


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, in splits small enough for a task to sort in memory."""
    apply_default_settings(spark, MAX_PARTITION_BYTES_KEY)
    return spark.read.schema(schemas.INPUTS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_catalogs(spark: SparkSession, data_dir: str) -> Catalogs:
    """Read the country and indicator catalogs."""
    return Catalogs(
        read_input(spark, data_dir, "country_catalog"),
        read_input(spark, data_dir, "indicator_catalog"),
    )
