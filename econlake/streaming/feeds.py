"""Input sources for the streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from econlake.session import new_scratch_path
from econlake.sources import files


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, including its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about `num_batches` micro-batches, to backfill a streaming job.

    Rows are assigned to batches by hash, in no meaningful order. Each file contains rows from only one batch.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "replay")
    batch_col = pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_batches)
    )
    # Write each batch separately so rows stream through; a partitioned write would sort every task's entire input.
    for batch_id in range(num_batches):
        df.filter(batch_col == batch_id).write.parquet(
            f"{scratch_path}/arrival={batch_id}"
        )
    num_files = files.count(spark, f"{scratch_path}/arrival=*/*.parquet")
    return read_file_stream(
        spark, scratch_path, df.schema, math.ceil(num_files / num_batches)
    )
