"""Centroid computation and nearest-centroid search for embedding vectors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from econlake import schemas
from econlake.functions.batches import batch_udf, limit_batch_size, map_batches
from econlake.functions.vectors import (
    as_directions,
    as_matrix,
    matrix_to_vectors,
    cosine,
    find_run_starts,
    group_indices_by_value,
)
from econlake.operators import neighbors
from econlake.session import collect_if_small

# About 200 MB at 768 dimensions, and enough cells to index a billion vectors.
MAX_BROADCAST_CENTROIDS = 32_768

_VECTORS_PER_PRODUCT = 512


def compute_centroids(
    vectors: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the mean of the L2-normalized `embedding` vectors per group, with the vector count as `members`.

    The grouping columns must not be null. Integer columns listed in `count_cols` are also summed.
    Each batch is pre-aggregated, so a group of any size shuffles only one row per batch.
    """
    sum_cols = ["members", *count_cols]
    input_df = vectors.withColumn("members", lit(1)).select(
        *group_cols, *(col(name).cast("long") for name in sum_cols), "embedding"
    )
    schema = (
        input_df.drop("embedding")
        .schema.toNullable()
        .add("embedding", ArrayType(schemas.DOUBLE))
    )

    def sum_by_group(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        starts = find_run_starts([batch[name] for name in group_cols])
        return pa.record_batch(
            {name: batch[name].take(starts) for name in group_cols}
            | {
                name: np.add.reduceat(batch[name].to_numpy(), starts)
                for name in sum_cols
            }
            | {"embedding": matrix_to_vectors(np.add.reduceat(matrix, starts))}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_batch = batch.sort_by([(name, "ascending") for name in group_cols])
            yield sum_by_group(sorted_batch, as_directions(sorted_batch["embedding"]))

    def compute_means(sums: pa.RecordBatch) -> pa.RecordBatch:
        means = as_matrix(sums["embedding"]) / sums["members"].to_numpy()[:, None]
        return sums.set_column(
            sums.num_columns - 1, "embedding", matrix_to_vectors(means)
        )

    def merge_partial_sums(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, sorted_batches):
            combined = pa.concat_batches(
                [*pending, sum_by_group(batch, as_matrix(batch["embedding"]))]
            )
            sums = sum_by_group(combined, as_matrix(combined["embedding"]))
            pending = [sums[-1:]]
            if len(sums) > 1:
                yield compute_means(sums[:-1])
        yield from map(compute_means, pending)

    partial_sums = map_batches(input_df, compute_partial_sums, schema)
    return map_batches(
        partial_sums.repartition(*group_cols).sortWithinPartitions(*group_cols),
        merge_partial_sums,
        schema,
    )


class Centroids:
    """Cell centroids, backed by a DataFrame of `ref_type`, `cell`, `members` and `embedding`.

    Vectors are keyed by `ref_type` and `ref_id` and compared only with centroids of the same type. Up
    to `broadcast_limit` centroids are broadcast to avoid shuffling the vectors; larger sets fall back
    to a tiled search that returns the same cells. Empty cells are excluded.
    """

    def __init__(self, df: DataFrame, broadcast_limit: int = MAX_BROADCAST_CENTROIDS):
        self.frame = df.select("ref_type", "cell", "members", "embedding").filter(
            "members > 0"
        )
        collected = collect_if_small(self.frame, broadcast_limit)
        self._shared = (
            None
            if collected is None
            else df.sparkSession.sparkContext.broadcast(_group_by_ref_type(collected))
        )

    def release(self) -> None:
        """Unpersist the broadcast centroids from the executors once they are superseded."""
        if self._shared is not None:
            self._shared.unpersist()

    def assign(self, vectors: DataFrame, output_col: str = "cell") -> DataFrame:
        """Add each vector's nearest cell; ties go to the least cell, and a type without centres gets null."""
        return (
            self.probe(vectors, 1).withColumn(output_col, get("cells", 0)).drop("cells")
        )

    def probe(
        self, vectors: DataFrame, num_probes: int, min_members: int = 1
    ) -> DataFrame:
        """Add each vector's `num_probes` nearest `cells`, nearest first, plus any needed to reach `min_members`."""
        cells_type = ArrayType(self.frame.schema["cell"].dataType)
        if self._shared is None:
            return self._probe_by_tiles(vectors, num_probes, min_members, cells_type)
        centroids_bc = self._shared

        @batch_udf(cells_type)
        def find_nearest_cells(ref_types: pa.Array, embeddings: pa.Array) -> pa.Array:
            cell_type, centroids_by_type = centroids_bc.value
            cell_lists = [[]] * len(ref_types)
            for ref_type, indices in group_indices_by_value(ref_types):
                if ref_type in centroids_by_type:
                    for chunk in np.array_split(
                        indices, -(-len(indices) // _VECTORS_PER_PRODUCT)
                    ):
                        ranked = _rank_cells(
                            embeddings.take(chunk),
                            *centroids_by_type[ref_type],
                            num_probes,
                            min_members,
                        )
                        for row_index, cells in zip(chunk, ranked):
                            cell_lists[row_index] = cells
            return pa.array(cell_lists, pa.list_(cell_type))

        return limit_batch_size(vectors).withColumn(
            "cells", find_nearest_cells("ref_type", "embedding")
        )

    def with_similarity(self, assigned_df: DataFrame) -> DataFrame:
        """Add `centre_similarity`, the cosine similarity between each vector and the centroid of its `cell`."""
        centroids = self.frame.select(
            "ref_type", "cell", col("embedding").alias("centre")
        )
        joined = assigned_df.join(
            centroids if self._shared is None else broadcast(centroids),
            ["ref_type", "cell"],
            "left",
        )
        return joined.withColumn(
            "centre_similarity", cosine("embedding", "centre")
        ).drop("centre")

    def place(self, vectors: DataFrame) -> DataFrame:
        """Combine `assign` and `with_similarity` in a single Python worker. Every `ref_type` must have centroids."""
        if self._shared is None:
            return self.with_similarity(self.assign(vectors))
        centroids_bc = self._shared
        result_schema = (
            StructType()
            .add("cell", self.frame.schema["cell"].dataType)
            .add("centre_similarity", schemas.DOUBLE)
        )

        @batch_udf(result_schema)
        def find_nearest_cell(ref_types: pa.Array, embeddings: pa.Array) -> pa.Array:
            cell_type, centroids_by_type = centroids_bc.value
            assignments = np.zeros(len(ref_types), np.int64)
            similarities = np.zeros(len(ref_types))
            for ref_type, indices in group_indices_by_value(ref_types):
                cells, _, centroids = centroids_by_type[ref_type]
                for chunk in np.array_split(
                    indices, -(-len(indices) // _VECTORS_PER_PRODUCT)
                ):
                    unit_vectors = as_directions(embeddings.take(chunk))
                    nearest = neighbors.quantize_similarities(
                        unit_vectors @ centroids.T
                    ).argmax(axis=1)
                    assignments[chunk] = cells[nearest]
                    similarities[chunk] = np.einsum(
                        "ij,ij->i", unit_vectors, centroids[nearest]
                    ).clip(-1, 1)
            return pa.StructArray.from_arrays(
                [pa.array(assignments, cell_type), pa.array(similarities)],
                result_schema.names,
            )

        return vectors.withColumn(
            "placed", find_nearest_cell("ref_type", "embedding")
        ).select(*vectors.columns, "placed.*")

    def _probe_by_tiles(
        self,
        vectors: DataFrame,
        num_probes: int,
        min_members: int,
        cells_type: ArrayType,
    ) -> DataFrame:
        max_cells = max(num_probes, min_members)
        queries = vectors.select(
            struct("ref_type", "ref_id").alias("query_id"),
            lit(max_cells).alias("k"),
            "embedding",
            array("ref_type").alias("cells"),
        )
        corpus = self.frame.select(
            col("cell").alias("item_id"), col("ref_type").alias("cell"), "embedding"
        )
        preceding_members = F.sum("members").over(
            Window.partitionBy("ref_type", "ref_id").orderBy("rank")
        ) - col("members")
        nearest_cells = (
            neighbors.nearest(queries, corpus, max_cells, broadcast_limit=0)
            .select("query_id.*", "rank", col("item_id").alias("cell"))
            .join(self.frame.drop("embedding"), ["ref_type", "cell"])
            .withColumn("ahead", preceding_members)
            .filter((col("rank") <= num_probes) | (col("ahead") < min_members))
            .groupBy("ref_type", "ref_id")
            .agg(
                sort_array(collect_list(struct("rank", "cell")))["cell"].alias("cells")
            )
        )
        joined = vectors.join(nearest_cells, ["ref_type", "ref_id"], "left")
        return joined.withColumn("cells", coalesce("cells", array().cast(cells_type)))


def _group_by_ref_type(centroids: pa.Table) -> tuple[pa.DataType, dict]:
    sorted_centroids = centroids.sort_by("cell")
    centroids_by_type = {}
    for ref_type, indices in group_indices_by_value(
        sorted_centroids["ref_type"].combine_chunks()
    ):
        group = sorted_centroids.take(indices)
        centroids_by_type[ref_type] = (
            group["cell"].to_numpy(),
            group["members"].to_numpy(),
            as_directions(group["embedding"]),
        )
    return centroids["cell"].type, centroids_by_type


def _rank_cells(
    vectors: pa.Array,
    cells: np.ndarray,
    cell_sizes: np.ndarray,
    centroids: np.ndarray,
    num_probes: int,
    min_members: int,
) -> list:
    similarities = neighbors.quantize_similarities(as_directions(vectors) @ centroids.T)
    if num_probes == min_members == 1:
        return cells[similarities.argmax(axis=1), None].tolist()
    order = np.argsort(-similarities, axis=1, kind="stable")[
        :, : max(num_probes, min_members)
    ]
    required_counts = (cell_sizes[order].cumsum(axis=1) < min_members).sum(axis=1) + 1
    return [
        cells[nearest[: max(num_probes, required)]].tolist()
        for nearest, required in zip(order, required_counts)
    ]
