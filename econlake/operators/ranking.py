"""Per-group top-N, sampling and row numbering that scale to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from econlake.functions.keys import hash_to_fraction
from econlake.session import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based `rank`.

    Spark can apply a constant limit map-side, so a skewed group shuffles at most `limit` rows
    per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Nulls in a grouping column are treated as equal."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("rank")


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, limit: int
) -> DataFrame:
    """Sample about `limit` rows per group, never more, and add their `rank`. Smaller groups are kept in full.

    Sampling is based on a hash of `id_col`, so it is deterministic across task retries. Rows are
    prefiltered by a per-group threshold, so only `limit` plus a safety margin reach the shuffle.
    """
    hash_fraction = hash_to_fraction(xxhash64(id_col))
    thresholds = df.groupBy(group_col).agg(
        ((1.25 * limit + 64) / count("*")).alias("_cut_off")
    )
    sampled_df = (
        df.join(materialize(thresholds, "cut-offs"), group_col)
        .filter(hash_fraction <= col("_cut_off"))
        .drop("_cut_off")
    )
    return top_n_per_group(sampled_df, [group_col], [hash_fraction, id_col], limit)


def with_row_number(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add a 1-based `position` within each non-null group, without moving a whole group into one task.

    Rows are range-partitioned and sorted. A row's position is its row number for the group within
    its partition plus the group's row count in earlier partitions. Range boundaries are sampled, so
    the sorted data is materialized to keep the partitioning stable.
    """
    sorted_df = materialize(
        df.repartitionByRange(group_col, order_col)
        .sortWithinPartitions(group_col, order_col)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "sorted",
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - col("_rows")
    offsets = (
        sorted_df.groupBy(group_col, "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            group_col, "_slice", (preceding_count - col("_first") + 1).alias("_shift")
        )
    )
    position = col("_serial") + col("_shift")
    return sorted_df.join(offsets, [group_col, "_slice"]).select(
        *df.columns, position.alias("position")
    )
