"""Spark session defaults, shared scratch space and small helpers for running jobs."""

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches reuse their plans; the default of 100 entries would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One country, indicator or report can account for a third of a table, so split skewed join
    # partitions even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A Python worker uses about 10x the size of a vector or text batch in memory, and Spark's default is 64 MB.
    ARROW_BATCH_BYTES_KEY: "2m",
    # Deduplication sorts a task's entire split, and observations expand to over 20x their on-disk size.
    MAX_PARTITION_BYTES_KEY: "16m",
    # Streams never drop late rows, so their state never expires and needs a disk-backed store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "econlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, *DEFAULT_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, *keys: str) -> None:
    """Apply the library's default for each given config key that is not already set on the session."""
    for key in keys:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, DEFAULT_SETTINGS[key])


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, because executors on a cluster cannot access a
    directory local to the driver.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(
            os.path.join(tempfile.gettempdir(), "econlake")
        )
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/econlake-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to shared scratch space and read it back, using the `spark` session if given.

    Unlike a cache, the copy survives executor loss, so model calls and other work that must not
    be repeated are never recomputed.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` if it has at most `max_rows` rows, else return None. Used as the size check before broadcasts."""
    if max_rows < 1:
        return None
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
