"""Exact top-k by cosine similarity that leaves most cells of an index unread.

Angles obey the triangle inequality. If a query lies at the angle a from a cell's centre, and no
member lies further than r from that centre, then no member is nearer to the query than a - r. A
first pass over the nearest cells gives each query a k-th hit, and a second reads only the cells
whose bound reaches that hit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, collect_list, concat, lit, size
from pyspark.sql.types import StructType

from econlake import schemas
from econlake.functions.vectors import as_directions
from econlake.operators import neighbors, vector_index
from econlake.operators.neighbors import MAX_BROADCAST_QUERIES, TILE_ROWS
from econlake.operators.tiles import compare_by_cell, in_one_cell
from econlake.operators.vector_index import VectorIndex
from econlake.session import materialize

FIRST_PROBES = 2

# Similarities tie at six decimals, so a cell whose bound falls short by less than that must still be read.
_TIE_MARGIN = 2e-6
_QUERIES_PER_PRODUCT = 256


def search(
    index: VectorIndex,
    ref_type: str,
    queries: DataFrame,
    max_k: int,
    first_probes: int = FIRST_PROBES,
    broadcast_limit: int = MAX_BROADCAST_QUERIES,
) -> tuple[DataFrame, DataFrame]:
    """The result of `neighbors.nearest` over all members of a type, ties included, and each query's `cells` read.

    The index's centres must have their `least_similarity`. `first_probes` changes the work and never the result.
    """
    own = index.of_type(ref_type)
    corpus = vector_index.as_corpus(own)
    nearby = vector_index.probe(
        own, queries.withColumn("ref_type", lit(ref_type)), first_probes, max_k
    )
    nearby = materialize(nearby.drop("ref_type"), "probes")
    early = materialize(
        neighbors.nearest(nearby, corpus, max_k, broadcast_limit), "early-hits"
    )

    floors = early.groupBy("query_id").agg(F.min("similarity").alias("floor"))
    open_cells = _reaching(
        nearby.drop("cells").join(floors, "query_id"), own.centres, broadcast_limit
    )
    further = nearby.join(
        open_cells.groupBy("query_id").agg(collect_list("open").alias("open")),
        "query_id",
    )
    further = materialize(
        further.withColumn("open", array_except("open", "cells")), "open-cells"
    )

    asking = further.withColumn("cells", col("open")).filter(size("cells") > 0)
    late = neighbors.candidates(asking, corpus, broadcast_limit)
    found = (
        early.join(nearby.select("query_id", "k"), "query_id")
        .select(late.columns)
        .union(late)
    )
    return neighbors.ranked(found, max_k), further.select(
        "query_id", concat("cells", "open").alias("cells")
    )


def similarity_bounds(
    to_centres: np.ndarray, least_similarities: np.ndarray
) -> np.ndarray:
    """The most that any member of a cell can resemble a query, given both their similarities to its centre."""
    return np.cos(
        (np.arccos(to_centres.clip(-1, 1)) - np.arccos(least_similarities)).clip(0)
    )


def _reaching(
    queries: DataFrame, centres: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Each query with every `open` cell whose bound reaches its `floor`."""

    def compare(asking: pa.Table, cells: pa.Table) -> Iterator[pa.RecordBatch]:
        directions = as_directions(cells["embedding"])
        numbers = cells["open"].to_numpy()
        for block in asking.combine_chunks().to_batches(_QUERIES_PER_PRODUCT):
            to_centres = as_directions(block["embedding"]) @ directions.T
            bounds = similarity_bounds(to_centres, cells["least_similarity"].to_numpy())
            query, cell = np.nonzero(
                bounds + _TIE_MARGIN >= block["floor"].to_numpy()[:, None]
            )
            yield pa.record_batch(
                {"query_id": block["query_id"].take(query), "open": numbers[cell]}
            )

    sides = in_one_cell(
        queries,
        centres.select(col("cell").alias("open"), "least_similarity", "embedding"),
    )
    schema = (
        StructType()
        .add("query_id", queries.schema["query_id"].dataType)
        .add("open", schemas.INT)
    )
    return compare_by_cell(
        *sides, compare, schema, broadcast_limit, TILE_ROWS, TILE_ROWS
    )
