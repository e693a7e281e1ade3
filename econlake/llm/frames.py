"""DataFrame helpers for passing input columns through operators, size-checked broadcasts and checkpoints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
)

from econlake.session import new_scratch_path

BROADCAST_BYTES = 32 * 2**20
# Maximum Bloom filter size in 64-bit words, for any number of keys. Five million keys give a 1 in 60 false positive rate.
BLOOM_WORDS = 2**20


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct, so their names cannot collide with the added working columns."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_rows(packed_df: DataFrame, *kept: str, **computed_cols: Column) -> DataFrame:
    """Unpack the input columns from `row` and append the output columns, which replace inputs of the same name."""
    output_cols = [*kept, *computed_cols]
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return packed_df.withColumns(computed_cols).select(
        *(col("row")[name].alias(name) for name in input_cols), *output_cols
    )


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of simple column types if its measured size is within the limit.

    Other tables are left to a shuffle join. Spark's own decision comes too late when the other side
    is a corpus: it shuffles the texts before finding that it could have broadcast.
    """
    return broadcast(side) if _fits_broadcast(side) else side


def sparse_join(
    rows: DataFrame, side: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi join where only a few of very many `rows` match the materialized table `side`.

    If `side` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only
    the rows that pass the filter are shuffled. The result is the same either way.
    """
    if _fits_broadcast(side):
        return rows.join(broadcast(side), key, how)
    return _apply_bloom_filter(rows, side, key).join(side, key, how)


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared scratch space, preserving the partitioning and order that a table write would lose."""
    spark = df.sparkSession
    checkpoint_dir = new_scratch_path(spark, "checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def _fits_broadcast(side: DataFrame) -> bool:
    row_bytes = lit(16 + 8 * len(side.columns)).cast("long")
    for field in side.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            row_bytes += 16 + 8 * coalesce(array_size(field.name), lit(0)).cast("long")
        elif not isinstance(field.dataType, (NumericType, BooleanType)):
            return False
    return (side.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _apply_bloom_filter(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in `side`, plus a few false positives. Each key sets three bits of one word."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = pmod(key_hash, lit(BLOOM_WORDS))
    bloom_filter = side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
