"""Split an ordered corpus into contiguous shards of nearly equal byte size, using global prefix sums."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    left,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    struct,
)

from econlake.functions.text import null_to_empty
from econlake.llm.frames import broadcast_if_small, pack_rows, unpack_rows
from econlake.llm.prefix_sums import range_partition_rows, add_offsets
from econlake.llm.text import digest
from econlake.session import materialize

# In file order, sizes are summed in slices of 2^SLICE_BITS consecutive rows, so no task has to sum a whole file.
SLICE_BITS = 18
# Groups no larger than this fraction of the mean shard size are never split.
MAX_UNSPLIT_GROUP_FRACTION = 0.25


def stored_size_bytes() -> Column:
    """Return the UTF-8 byte length of `text` (zero for null), plus one for the separator that follows it in a shard."""
    return octet_length(null_to_empty("text")).cast("long") + 1


def get_file_order(docs: DataFrame) -> list[Column] | None:
    """Return sort keys for the rows' order in their Parquet files, or None if the rows do not come from such files.

    Spark zero-pads part numbers to only five digits, so they are compared numerically.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        path = metadata["file_path"]
        file_name = metadata["file_name"]
        directory = left(path, F.length(path) - F.length(file_name))
        order = [
            directory,
            regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("long"),
            file_name,
            metadata["row_index"],
        ]
        docs.select(*order)
    except AnalysisException:
        return None
    return order


def assign_shards(
    docs: DataFrame,
    shards: int,
    order: Sequence[Column | str] | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, its zero-based `shard`, and its `slot`, a consecutive zero-based index within the shard.

    Rows are sorted by `order` (by default `doc_id`, then a digest of `text`) and their cumulative
    size is split into `shards` equal ranges. Each row goes to the range containing its midpoint, so
    no shard deviates from the mean size by more than the largest row. `size` must be positive, and
    defaults to `stored_size_bytes`.

    Rows with the same `group` are kept adjacent. A shard boundary inside a group moves to the
    group's nearer edge, so a shard may deviate by a quarter of the mean, if that exceeds the largest row.
    Only a group that by itself exceeds this bound is split, so the bound holds regardless of skew.

    Nulls sort first. Duplicate and tied rows get adjacent slots. Shards can be empty if there are
    too few rows or a single text is larger than a shard. Empty input gives empty output, and output
    columns overwrite input columns of the same name.
    """
    _validate_shard_count(shards)
    sort_keys = {
        f"key_{index}": struct(key)
        for index, key in enumerate(order or ("doc_id", digest("text")))
    }
    if group is not None:
        sort_keys = {"group": struct(group.alias("value")), **sort_keys}
    packed = pack_rows(
        docs,
        size=(stored_size_bytes() if size is None else size).cast("long"),
        **sort_keys,
    )
    partitioned = range_partition_rows(packed, *sort_keys)
    return _cut(partitioned, partitioned.drop("row"), shards)


def assign_shards_in_file_order(docs: DataFrame, shards: int) -> DataFrame:
    """Return the result of `assign_shards` ordered by `get_file_order`, without sorting or copying the texts.

    Parquet files are already ordered partitions, so only the row sizes are shuffled. Falls back to a
    sort if rows were filtered or duplicated after being read, or do not come from files.
    """
    _validate_shard_count(shards)
    order = get_file_order(docs)
    if order is None:
        return assign_shards(docs, shards)
    directory, part_number, file_name, row_index = order
    slice_fields = {
        "folder": directory,
        "part": part_number,
        "name": file_name,
        "block": shiftright(row_index, SLICE_BITS),
    }
    slice_key = struct(*(value.alias(field) for field, value in slice_fields.items()))
    partitioned = pack_rows(
        docs, size=stored_size_bytes(), slice=slice_key, serial=row_index
    )
    sizes = materialize(partitioned.drop("row"), "stored-sizes")
    span = F.max("serial") - F.min("serial") + 1
    contiguity = sizes.groupBy("slice").agg(
        ((count("*") == span) & (count_distinct("serial") == span)).alias("whole")
    )
    return (
        _cut(partitioned, sizes, shards)
        if contiguity.filter("NOT whole").isEmpty()
        else assign_shards(docs, shards, order)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet dataset, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _validate_shard_count(shards: int) -> None:
    if shards < 1:
        raise ValueError("shards must be at least 1")


def _cut(partitioned: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """Compute shard boundaries from `sizes` (`partitioned` without its packed rows) and join them back as `serial` ranges."""
    total_size, max_row_size = sizes.agg(F.sum("size"), F.max("size")).first()

    def get_shard_index(offset: Column, length: Column) -> Column:
        doubled_midpoint = (2 * offset + length).cast("decimal(24,0)")
        return call_function(
            "div", doubled_midpoint * shards, lit(2 * (total_size or 1))
        ).cast("int")

    assignments = add_offsets(sizes, col("size"))
    assignments = assignments.withColumn(
        "shard", get_shard_index(col("offset"), col("size"))
    )
    if "group" in sizes.columns:
        max_unsplit_size = max(
            max_row_size or 0, MAX_UNSPLIT_GROUP_FRACTION * (total_size or 0) / shards
        )
        group_shards = assignments.groupBy("group").agg(
            get_shard_index(F.min("offset"), F.sum("size")).alias("group_shard"),
            (
                (F.min("shard") < F.max("shard")) & (F.sum("size") <= max_unsplit_size)
            ).alias("is_spared"),
        )
        # Safe to broadcast: at most one group spans each shard boundary.
        assignments = assignments.join(
            broadcast(group_shards.filter("is_spared")), "group", "left"
        )
        assignments = assignments.withColumn("shard", coalesce("group_shard", "shard"))

    # A new range starts only at a slice or shard boundary, so there are fewer ranges than slices plus shards.
    ranges = broadcast_if_small(
        materialize(
            _compute_shard_ranges(assignments).withColumn("slice", digest("slice")),
            "shard-runs",
        )
    )
    joined = (
        partitioned.withColumn("slice", digest("slice"))
        .join(ranges, "slice")
        .filter("serial BETWEEN first AND last")
    )
    return unpack_rows(
        joined, "size", "shard", slot=col("first_slot") + col("serial") - col("first")
    )


def _compute_shard_ranges(assignments: DataFrame) -> DataFrame:
    """Return the `serial` range (`first` to `last`) and its `first_slot` for each slice and shard."""
    ranges = assignments.groupBy("slice", "shard").agg(
        F.min("serial").alias("first"), F.max("serial").alias("last")
    )
    length = col("last") - col("first") + 1
    return ranges.withColumn(
        "first_slot",
        F.sum(length).over(Window.partitionBy("shard").orderBy("slice")) - length,
    )
