"""Helpers for running Python functions on Arrow batches with a bounded byte size, regardless of row width."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType

from econlake.session import ARROW_BATCH_BYTES_KEY, apply_default_settings

Batches = Iterator[pa.RecordBatch]


def batch_udf(
    return_type: DataType,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Decorate a module-level function as an `arrow_udf`.

    A UDF stays bound to its first SparkContext, so a new one is created on every call.
    """

    def decorator(func: Callable[..., pa.Array]) -> Callable[..., Column]:
        @wraps(func)
        def wrapper(*columns: Column | str) -> Column:
            apply_default_settings(SparkSession.active(), ARROW_BATCH_BYTES_KEY)
            return arrow_udf(func, return_type)(*columns)

        return wrapper

    return decorator


def limit_batch_size(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size in the session of `df`. A `batch_udf` can only configure the active session."""
    apply_default_settings(df.sparkSession, ARROW_BATCH_BYTES_KEY)
    return df


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Apply `mapInArrow` with a byte limit on each batch."""
    return limit_batch_size(df).mapInArrow(func, schema)


def build_string_list_array(string_lists: Iterable[Iterable[str]]) -> pa.ListArray:
    """Build an Arrow array of string lists incrementally.

    `pa.array` would materialize all strings as Python objects, using many times the memory.
    """
    data = bytearray()
    string_offsets = array("i", [0])
    list_offsets = [0]
    for strings in string_lists:
        for string in strings:
            data += string.encode()
            string_offsets.append(len(data))
        list_offsets.append(len(string_offsets) - 1)
    values = pa.StringArray.from_buffers(
        list_offsets[-1], pa.py_buffer(string_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(list_offsets, values)
