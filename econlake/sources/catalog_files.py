"""Reader for the curated catalog CSV files: UTF-8, with a header row and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_catalog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a catalog CSV file or directory as strings, treating empty fields as null.

    A header that differs from the schema, or a malformed row, fails the job rather than shifting columns.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema)
