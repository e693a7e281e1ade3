"""Read standalone Parquet files by glob pattern or recursive directory scan."""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, isnotnull, xxhash64
from pyspark.sql.types import StructType

from econlake import schemas
from econlake.functions.batches import batch_udf
from econlake.session import materialize, create_empty_df
from econlake.sources import files

# An empty Parquet file contains little more than its schema.
_MAX_EMPTY_FILE_BYTES = 65_536
_FILE_LISTING_SCHEMA = (
    StructType().add("path", schemas.STRING).add("length", schemas.LONG)
)


class ScanResult(NamedTuple):
    """The rows read from a directory, and the `path` and `length` of each unreadable file."""

    rows: DataFrame
    unreadable: DataFrame


def scan_glob(
    spark: SparkSession, root: str, pattern: str, schema: StructType
) -> DataFrame:
    """Read the files under `root` that match a glob, discovering partition columns from `column=value` directories."""
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(f"{root}/{pattern}")
        .select(schema.names)
    )


def scan_recursive(spark: SparkSession, root: str, schema: StructType) -> ScanResult:
    """Read all files under `root` recursively. Corrupt files are skipped entirely, even if partially readable.

    A missing or empty root returns no rows.
    """
    if not files.exists(spark, root):
        return ScanResult(
            create_empty_df(spark, schema), create_empty_df(spark, _FILE_LISTING_SCHEMA)
        )
    df = (
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, ignoreCorruptFiles=True)
        .parquet(root)
    )
    path_col = col("_metadata.file_path").alias("path")
    # A count that reads no columns comes from the footer. Hashing every column counts only the decodable rows.
    footer_counts_df = df.groupBy(path_col).count()
    decoded_counts_df = df.groupBy(path_col).agg(
        count("*").alias("count"), bit_xor(xxhash64(*schema.names)).alias("hash")
    )
    intact_files_df = footer_counts_df.join(
        decoded_counts_df.filter(isnotnull("hash")), ["path", "count"]
    )

    all_files_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True).select(
        path_col, "length", "content"
    )
    empty_files_df = all_files_df.filter(col("length") <= _MAX_EMPTY_FILE_BYTES).filter(
        _is_empty_parquet("content")
    )
    readable_df = intact_files_df.select("path").union(empty_files_df.select("path"))
    unreadable_df = materialize(
        all_files_df.select(_FILE_LISTING_SCHEMA.names).join(
            readable_df, "path", "left_anti"
        ),
        "unreadable-files",
    )
    return ScanResult(
        df.select("*", path_col)
        .join(unreadable_df, "path", "left_anti")
        .select(schema.names),
        unreadable_df,
    )


@batch_udf(schemas.BOOLEAN)
def _is_empty_parquet(contents: pa.Array) -> pa.Array:
    """Return whether each file is valid Parquet with zero rows."""

    def is_empty(content: pa.Scalar) -> bool:
        try:
            return pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows == 0
        except (pa.ArrowException, OSError):
            return False

    return pa.array(map(is_empty, contents), pa.bool_())
