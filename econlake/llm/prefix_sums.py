"""Distributed prefix sums over a global order, without moving all rows, or a whole group, into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from econlake.operators.joins import null_safe_join
from econlake.session import materialize


def range_partition_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as `slice` and a monotonically increasing `serial`.

    Range boundaries are sampled, so the result is materialized to keep the partition assignment stable.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        "slice": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_columns), "sorted")


def add_offsets(
    partitioned: DataFrame, size: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` per group: preceding partitions' totals plus a local running sum."""
    partition_keys = [*group_by, "slice"]
    totals = partitioned.groupBy(*partition_keys).agg(F.sum(size).alias("slice_size"))
    partition_offset = F.sum("slice_size").over(
        Window.partitionBy(*group_by).orderBy("slice")
    ) - col("slice_size")
    partition_starts = totals.select(
        *partition_keys, partition_offset.alias("slice_start")
    )
    local_offset = (
        F.sum(size).over(Window.partitionBy(*partition_keys).orderBy("serial")) - size
    )
    joined = null_safe_join(partitioned, partition_starts, partition_keys, "inner")
    return joined.select(
        *partitioned.columns, (col("slice_start") + local_offset).alias("offset")
    )
