"""Shared helpers for vector operators over variable-length embedding columns."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, forall, lit

from econlake.llm import frames

# Memory budget for each side (queries or rows) of a tile.
TILE_BYTES = 32 * 2**20


def is_finite(vector: str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack finite vectors as the rows of a float64 matrix, zero-padding shorter ones."""
    matrix = np.zeros((len(vectors), dimensions))
    value_mask = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def compute_block_limits(query_bytes: int, row_bytes: int) -> tuple[int, int, int]:
    """Return (max broadcast queries, queries per tile, rows per tile) for the given query and row sizes."""
    return (
        frames.BROADCAST_BYTES // query_bytes,
        -(-TILE_BYTES // query_bytes),
        -(-TILE_BYTES // row_bytes),
    )


def top_k_distinct(
    df: DataFrame, group: list[str], order: list[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` distinct rows per group with a 1-based `rank`. Groups are pruned map-side."""
    ranked_df = df.withColumn(
        "rank", dense_rank().over(Window.partitionBy(group).orderBy(order))
    )
    return ranked_df.filter(col("rank") <= limit).distinct()
