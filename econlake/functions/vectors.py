"""Column expressions for embeddings, and executor-side conversions between Arrow and NumPy."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from econlake import schemas
from econlake.functions.batches import batch_udf

DIMENSIONS = 768


def is_well_formed(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector has exactly `dimensions` components, all finite. Returns false for null."""
    # array_contains returns null instead of false if a component is null, which also fails the check.
    has_no_nan = ~array_contains(vector, lit(math.nan).cast("float"))
    is_bounded = (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)
    return coalesce((size(vector) == dimensions) & has_no_nan & is_bounded, lit(False))


def is_usable(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector is well formed and non-zero, so that cosine similarity is defined."""
    return is_well_formed(vector, dimensions) & (
        (array_max(vector) != 0) | (array_min(vector) != 0)
    )


@batch_udf(schemas.BINARY)
def pack(vectors: pa.Array) -> pa.Array:
    """Serialize well-formed vectors losslessly: one byte for the component size, then the components.

    Spark processes arrays element by element but binary values as a whole, so packing helps when vectors
    are read or shuffled repeatedly. The similarity, hash and matrix functions also accept packed vectors.
    """
    components = vectors.flatten().to_numpy()
    packed = np.insert(
        components.view(np.uint8).reshape(len(vectors), -1),
        0,
        components.itemsize,
        axis=1,
    )
    return pa.array(map(bytes, packed), pa.binary())


@batch_udf(schemas.DOUBLE)
def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the cosine similarity of two well-formed vectors, or 0 if either is a zero vector."""
    return pa.array(
        np.einsum("ij,ij->i", as_directions(left), as_directions(right)).clip(-1, 1)
    )


def direction_hash(vector: Column | str) -> Column:
    """Return a scale-invariant hash, shared by usable vectors that have the same direction."""
    return xxhash64(_project_directions(vector))


def fingerprint(vector: Column | str) -> Column:
    """Hash a vector for change detection. Hashes of packed and unpacked vectors are not comparable."""
    return xxhash64(vector).alias("fingerprint")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a new float64 matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_list(vectors.type):
        return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    packed = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(
        len(vectors), -1
    )
    return packed[:, 1:].view(f"<f{packed[0, 0]}").astype(np.float64)


def as_directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert like `as_matrix` and L2-normalize each row. All-zero rows are left unchanged."""
    matrix = as_matrix(vectors)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1.0)[:, None]
    return matrix


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_run_starts(columns: Sequence[pa.Array]) -> np.ndarray:
    """Return the start index of each run of equal values. Columns must be sorted, non-empty and without nulls."""
    change_masks = [
        pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in columns
    ]
    return np.flatnonzero(np.r_[True, np.any(change_masks, axis=0)])


def group_indices_by_value(column: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct value with its row indices. The column must not contain nulls."""
    if len(column):
        sort_indices = pc.sort_indices(column).to_numpy()
        for row_indices in np.split(
            sort_indices, find_run_starts([column.take(sort_indices)])[1:]
        ):
            yield column[int(row_indices[0])].as_py(), row_indices


@batch_udf(ArrayType(schemas.LONG))
def _project_directions(vectors: pa.Array) -> pa.Array:
    """Project normalized vectors onto four fixed random axes, quantizing to suppress float32 rounding noise."""
    unit_vectors = as_directions(vectors)
    axes = np.random.default_rng(0).standard_normal((unit_vectors.shape[1], 4))
    return matrix_to_vectors(np.rint(unit_vectors @ axes * 1e5).astype(np.int64))
