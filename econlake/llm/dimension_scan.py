"""Approximate nearest neighbour search with an adaptive dimension scan (Gao and Long, "ADSampling", 2023).

Vectors are randomly rotated and stored as column blocks in the lists of an inverted file (IVF) index.
After the rotation, the fraction of a squared distance in the first d of D dimensions follows
Beta(d/2, (D-d)/2). This allows a hypothesis test after each block: a candidate is pruned as soon as
its partial distance would be improbable for a vector as close as the query's current k-th neighbour.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from econlake.functions.clustering import fit_kmeans, nearest_centre
from econlake.llm.vectors import (
    compute_block_limits,
    top_k_distinct,
    is_finite,
    to_padded_matrix,
)
from econlake.operators.ranking import first_per_group
from econlake.operators.tiles import compare_by_cell
from econlake.session import materialize, run_concurrently

# Lists are stored in segments of about this many components, so that a skewed list is spread over many tasks.
SEGMENT_COMPONENTS = 2**15
# One in this many of a query's lists is scanned without pruning to establish the search radius.
FIRST_BLOCK_DIVISOR = 16
SAMPLES_PER_LIST = 16

# Blocks are stored as float32. This tolerance, relative to the vector norms, covers the resulting distance error.
_STORAGE_TOLERANCE = 1e-6
_ROWS_PER_PRODUCT = 256
_SEGMENT_SCHEMA = "cell int, part int, size int, ids binary, unit double, blocks array<binary>, originals binary"
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Layout:
    """Storage layout that applies a `rotation` to vectors and splits them into blocks of `block_columns`."""

    rotation: np.ndarray
    block_columns: int

    @classmethod
    def drawn(cls, dimensions: int, block_columns: int) -> "Layout":
        """Create a layout with a uniformly random rotation, using a fixed seed."""
        orthogonal, triangular = np.linalg.qr(
            np.random.default_rng(0).standard_normal((dimensions, dimensions))
        )
        return cls(orthogonal * np.sign(triangular.diagonal()), block_columns)

    @property
    def dimensions(self) -> int:
        """The number of components per vector."""
        return len(self.rotation)

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into column blocks."""
        return np.hsplit(vectors @ self.rotation, self.ends()[:-1])

    def ends(self) -> list[int]:
        """Return the cumulative number of dimensions read after each block."""
        return [
            *range(self.block_columns, self.dimensions, self.block_columns),
            self.dimensions,
        ]

    def critical_shares(self, significance: float) -> list[float]:
        """Return, per block, the cumulative fraction of a squared distance exceeded with probability `significance`."""
        # Express the beta variable as the squared sine of an angle, so that its density has no singularities.
        angles = (np.arange(4_096) + 0.5) * np.pi / 8_192
        shares = []
        for dims_read in self.ends()[:-1]:
            log_density = (dims_read - 1) * np.log(np.sin(angles)) + (
                self.dimensions - dims_read - 1
            ) * np.log(np.cos(angles))
            tail_mass = np.exp(log_density - log_density.max())[::-1].cumsum()[::-1]
            shares.append(
                np.sin(angles[tail_mass < significance * tail_mass[0]]).min(initial=1.0)
                ** 2
            )
        return [*shares, 1.0]

    def segment(self, members: pa.Table) -> pa.Table:
        """Encode part of a list as one segment row: IDs, blocks scaled by a common `unit`, and original vectors."""
        ids, first_indices = np.unique(members["vec_id"].to_numpy(), return_index=True)
        vectors = to_padded_matrix(
            members["embedding"].take(first_indices), self.dimensions
        )
        scale = np.linalg.norm(vectors, axis=1).max() or 1.0
        is_float32 = pa.types.is_float32(members["embedding"].type.value_type)
        segment_cols = {
            "size": pa.array([len(ids)], pa.int32()),
            "ids": [ids.tobytes()],
            "unit": [scale],
            "blocks": [
                [
                    (block / scale).astype(np.float32).tobytes()
                    for block in self.blocks(vectors)
                ]
            ],
            "originals": [
                vectors.astype(np.float32 if is_float32 else np.float64).tobytes()
            ],
        }
        return pa.table(
            {name: members[name][:1] for name in ("cell", "part")} | segment_cols
        )


@dataclass(frozen=True)
class ScanIndex:
    """IVF index of a table's valid vectors, with list centroids (`centres`), list `sizes` and stored `segments`.

    By default a search probes `probes` lists, which achieved the given `recall` on the trial queries.
    """

    layout: Layout
    centres: np.ndarray
    sizes: np.ndarray
    segments: DataFrame
    probes: int = 1
    recall: float = 1.0

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        significance: float = 0.001,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`), excluding its own ID.

        The output has only `query_id`, `rank`, `vec_id` and `score`, the double-precision Euclidean
        distance between the original vectors. Ties are broken by the smaller ID. Additional lists are
        probed if the nearest contain too few vectors, so each query gets `k` hits or all that exist.
        Each test prunes a true neighbour with probability at most `significance`; at 0, and with
        every list probed, the search is exact.

        Queries are validated as in `build` and deduplicated. Invalid queries and an empty index
        return no rows. A query must not have more components than the longest indexed vector.
        """
        if k < 1 or (probes is not None and probes < 1) or not 0 <= significance < 1:
            raise ValueError(
                "k and probes must be at least 1, and significance from 0 to below 1"
            )
        probes, centres, sizes = probes or self.probes, self.centres, self.sizes

        @arrow_udf("array<int>")
        def select_lists(embeddings: pa.Array) -> pa.Array:
            return _select_probe_lists(centres, sizes, probes, k + 1, embeddings)

        valid_queries = first_per_group(
            _filter_valid_vectors(queries if sizes.any() else queries.limit(0)),
            ["vec_id"],
            ["embedding"],
        )
        valid_queries = materialize(
            valid_queries.toDF("query_id", "embedding").withColumn(
                "lists", select_lists("embedding")
            ),
            "asked",
        )

        dimensions = self.layout.dimensions
        initial_probes = -(-probes // FIRST_BLOCK_DIVISOR)
        scan = partial(_scan, self.layout, self.layout.critical_shares(significance), k)
        limits = compute_block_limits(
            8 * dimensions + 12 * max(probes, k + 1) + 64, 12 * SEGMENT_COMPONENTS
        )

        def scan_lists(query_df: DataFrame, start: int, count: int) -> DataFrame:
            probe_df = query_df.select(
                "query_id",
                "embedding",
                "radius",
                F.slice("lists", start, count).alias("cells"),
            )
            return compare_by_cell(
                probe_df, self.segments, scan, StructType.fromDDL(_HITS_SCHEMA), *limits
            )

        unbounded_queries = valid_queries.withColumn("radius", lit(math.inf))
        initial_hits = materialize(
            _top_k_nearest(scan_lists(unbounded_queries, 1, initial_probes), k),
            "early-hits",
        )
        radii = initial_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("radius")
        )
        bounded_queries = valid_queries.join(radii, "query_id", "left").withColumn(
            "radius", coalesce("radius", lit(math.inf))
        )
        hits = initial_hits.drop("rank").union(
            scan_lists(bounded_queries, initial_probes + 1, len(self.centres))
        )
        return _top_k_nearest(hits, k).select("query_id", "rank", "vec_id", "score")


def build(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_rows: int = 16_384,
    trials: int = 256,
    block_columns: int = 16,
) -> ScanIndex:
    """Index the valid rows of `vectors` (an integer `vec_id` and an `embedding`) into about sqrt(n) lists.

    Centroids are fitted on at most `sample_rows` rows, which also bounds their number. Up to
    `trials` held-out rows are searched by brute force to determine how many lists must be probed
    to reach `target_recall` on their `k` true neighbours.

    A row is invalid if its ID is null, or if its vector is null, empty, zero or has a null or
    non-finite component. An ID must identify a single vector; duplicate rows count once. Short
    vectors are zero-padded. An empty table produces an empty index.
    """
    if min(k, sample_rows, trials, block_columns) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "counts must be at least 1, and target_recall above 0 and at most 1"
        )
    vectors = _filter_valid_vectors(vectors)
    row_count, max_dimensions = vectors.agg(
        F.count("*"), F.max(size("embedding"))
    ).first()
    layout = Layout.drawn(max_dimensions or 1, block_columns)
    sample_size = sample_rows + trials

    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    sampled = (
        vectors.filter(sample_key * row_count <= 2 * sample_size + 64)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    sampled = (
        sampled
        if sampled.num_rows
        else vectors.orderBy(sample_key).limit(sample_size).toArrow()
    )
    holdout_size = min(trials, sampled.num_rows // 4)
    train_vectors = (
        to_padded_matrix(sampled["embedding"][holdout_size:], layout.dimensions)
        if row_count
        else np.zeros((1, 1))
    )
    centres = fit_kmeans(
        train_vectors,
        max(1, min(math.isqrt(row_count), len(train_vectors) // SAMPLES_PER_LIST)),
    )

    # Add one to each count, because the sample may underestimate the size of a list.
    estimated_sizes = (
        (
            np.bincount(nearest_centre(train_vectors, centres), minlength=len(centres))
            + 1
        )
        * row_count
        / len(train_vectors)
    )
    segment_counts = (
        np.ceil(estimated_sizes * layout.dimensions / SEGMENT_COMPONENTS)
        .clip(1)
        .astype(np.int32)
    )
    index, depth_counts = run_concurrently(
        vectors.sparkSession,
        lambda: _write_index(vectors, layout, centres, segment_counts),
        lambda: _count_neighbours_by_probe_depth(
            vectors, sampled[:holdout_size], centres, k
        ),
    )
    if not depth_counts.any():
        return replace(index, probes=len(centres))
    recalls = depth_counts.cumsum() / depth_counts.sum()
    required_depth = int(np.searchsorted(recalls, target_recall))
    return replace(
        index, probes=required_depth + 1, recall=float(recalls[required_depth])
    )


def prune_pairs_by_block(
    query_blocks: list[np.ndarray],
    stored_blocks: list[np.ndarray],
    radii: np.ndarray,
    shares: list[float],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """After each block, yield the pairs that may still be within their query's radius.

    Each result holds the query indices, member indices and partial squared distances. Only the first
    block is evaluated for all pairs; later blocks are evaluated only for pairs not yet pruned.
    """
    left = query_blocks[0]
    right = stored_blocks[0].astype(np.float64)
    sq_distances = (
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
    )
    query_idx, member_idx = np.nonzero(sq_distances <= shares[0] * radii[:, None] ** 2)
    partial_sq_distances = sq_distances[query_idx, member_idx].clip(0)
    yield query_idx, member_idx, partial_sq_distances
    for left, right, share in zip(query_blocks[1:], stored_blocks[1:], shares[1:]):
        partial_sq_distances = partial_sq_distances + _squared_norms(
            left[query_idx] - right[member_idx]
        )
        is_candidate = partial_sq_distances <= (share * radii**2)[query_idx]
        query_idx = query_idx[is_candidate]
        member_idx = member_idx[is_candidate]
        partial_sq_distances = partial_sq_distances[is_candidate]
        yield query_idx, member_idx, partial_sq_distances


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_nonzero = (array_max("embedding") != 0) | (array_min("embedding") != 0)
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite("embedding") & is_nonzero
    )
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def _top_k_nearest(hits: DataFrame, k: int) -> DataFrame:
    return top_k_distinct(hits, ["query_id"], ["score", "vec_id"], k)


def _write_index(
    vectors: DataFrame, layout: Layout, centres: np.ndarray, segment_counts: np.ndarray
) -> ScanIndex:
    """Assign each vector to its nearest list, hash-partition the lists into segments, and write them."""

    @arrow_udf("cell int, part int")
    def assign_segment(embeddings: pa.Array, id_hashes: pa.Array) -> pa.Array:
        cells = nearest_centre(
            to_padded_matrix(embeddings, layout.dimensions), centres
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [cells, id_hashes.to_numpy() % segment_counts[cells]], ["cell", "part"]
        )

    assigned = vectors.withColumn(
        "place", assign_segment("embedding", F.hash("vec_id"))
    ).select("place.*", "vec_id", "embedding")
    segments = assigned.groupBy("cell", "part").applyInArrow(
        lambda members: layout.segment(members), _SEGMENT_SCHEMA
    )
    segments = materialize(segments, "segments")
    return ScanIndex(
        layout,
        centres,
        _to_histogram(segments.groupBy("cell").sum("size"), len(centres)),
        segments,
    )


def _count_neighbours_by_probe_depth(
    vectors: DataFrame, trials: pa.Table, centres: np.ndarray, k: int
) -> np.ndarray:
    """Count the true neighbours of the trial queries found in their nearest list, second nearest list, and so on."""
    dimensions = centres.shape[1]
    trial_ids = trials["vec_id"].to_numpy()
    query_vectors = to_padded_matrix(trials["embedding"], dimensions)
    list_ranks = _rank_lists(query_vectors, centres).argsort(axis=1).astype(np.int32)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["vec_id"].to_numpy()
            points = to_padded_matrix(batch["embedding"], dimensions)
            scores = _squared_norms(points) - 2 * query_vectors @ points.T
            nearest = np.argpartition(scores, min(k, len(ids) - 1), axis=1)[:, : k + 1]
            trial_idx = np.indices(nearest.shape)[0].ravel()
            row_idx = nearest.ravel()
            depth = list_ranks[trial_idx, nearest_centre(points[row_idx], centres)]
            hits = {
                "query_id": trial_ids[trial_idx],
                "vec_id": ids[row_idx],
                "score": scores[trial_idx, row_idx],
                "depth": depth,
            }
            yield pa.record_batch(hits)

    neighbours = vectors.mapInArrow(
        brute_force_search, f"{_HITS_SCHEMA}, depth int"
    ).filter("vec_id != query_id")
    return _to_histogram(
        _top_k_nearest(neighbours, k).groupBy("depth").count(), len(centres)
    )


def _to_histogram(totals: DataFrame, length: int) -> np.ndarray:
    bins, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(bins, counts, length).astype(np.int64)


def _rank_lists(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(
        _squared_norms(centres) - 2 * queries @ centres.T, axis=1, kind="stable"
    )


def _select_probe_lists(
    centres: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    min_vectors: int,
    queries: pa.Array,
) -> pa.Array:
    """Return each query's `probes` nearest lists, nearest first, adding more until they contain `min_vectors`."""
    probe_lists = []
    for start in range(0, len(queries), _ROWS_PER_PRODUCT):
        rankings = _rank_lists(
            to_padded_matrix(
                queries[start : start + _ROWS_PER_PRODUCT], centres.shape[1]
            ),
            centres,
        )
        required_probes = (sizes[rankings].cumsum(axis=1) < min_vectors).sum(axis=1) + 1
        probe_lists += [
            ranking[: max(probes, required)].astype(np.int32)
            for ranking, required in zip(rankings, required_probes)
        ]
    return pa.array(probe_lists, pa.list_(pa.int32()))


def _scan(
    layout: Layout, shares: list[float], k: int, queries: pa.Table, segments: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest neighbours per segment, among the vectors that are not pruned."""
    for batch in queries.combine_chunks().to_batches(_ROWS_PER_PRODUCT):
        query_ids = batch["query_id"].to_numpy()
        query_vectors = to_padded_matrix(batch["embedding"], layout.dimensions)
        query_blocks, query_norms = layout.blocks(query_vectors), np.linalg.norm(
            query_vectors, axis=1
        )
        for segment in segments.to_pylist():
            ids, scale = np.frombuffer(segment["ids"], np.int64), segment["unit"]
            stored_blocks = [
                np.frombuffer(block, np.float32).reshape(len(ids), -1)
                for block in segment["blocks"]
            ]
            radii = (
                batch["radius"].to_numpy() + _STORAGE_TOLERANCE * (query_norms + scale)
            ) / scale
            *_, (query_idx, member_idx, _) = prune_pairs_by_block(
                [block / scale for block in query_blocks], stored_blocks, radii, shares
            )
            is_not_self = query_ids[query_idx] != ids[member_idx]
            query_idx = query_idx[is_not_self]
            member_idx = member_idx[is_not_self]

            component_bytes = len(segment["originals"]) // (
                len(ids) * layout.dimensions
            )
            originals = np.frombuffer(
                segment["originals"], f"f{component_bytes}"
            ).reshape(len(ids), -1)
            scores = np.sqrt(
                np.square(query_vectors[query_idx] - originals[member_idx]).sum(axis=1)
            )
            # Pairs are already ordered by query and ID, so a stable sort breaks ties by the smaller ID.
            order = np.lexsort((scores, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[member_idx],
                    "score": scores,
                }
            ).take(top_k)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
