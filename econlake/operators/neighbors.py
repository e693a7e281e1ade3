"""Exact top-k by cosine similarity.

Pairs of a query and a vector never become rows. A task multiplies a block of queries by a block of
vectors and passes on only each query's best k, which a window then merges.

Queries have `query_id`, `k` and `embedding`; the corpus has `item_id` and `embedding`. If the
corpus also has a `cell`, each query meets only the vectors of its `cells`.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size
from pyspark.sql.types import StructType

from econlake import schemas
from econlake.functions.vectors import as_directions, run_starts
from econlake.operators.ranking import top_per_group
from econlake.operators.tiles import compare_by_cell, in_one_cell

# At 768 dimensions these are 13 MB of broadcast queries, and 50 MB for either side of a tile.
MAX_BROADCAST_QUERIES = 4_096
TILE_ROWS = 16_384
# A cell of an index is small, so it is cheap to repeat for each block of queries: 13 MB in double precision.
QUERIES_PER_CELL_TILE = 2_048
# The lists of cells that travel with broadcast queries grow with the index; together they may take 16 MB.
MAX_BROADCAST_PROBES = 2_000_000

_QUERIES_PER_PRODUCT = 256
_SIMILARITY_STEPS = 1_000_000

Unpack = Callable[[pa.ChunkedArray], np.ndarray]


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    max_k: int,
    broadcast_limit: int = MAX_BROADCAST_QUERIES,
    tile_rows: int = TILE_ROWS,
    unpack: Unpack = as_directions,
) -> DataFrame:
    """Each query's `k` items of greatest `similarity`, to six decimals, with their `rank`; ties go to the least id.

    `unpack` turns the corpus's embeddings, in whatever form they are stored, into unit vectors.
    """
    return ranked(
        candidates(queries, corpus, broadcast_limit, tile_rows, unpack), max_k
    )


def ranked(found: DataFrame, max_k: int) -> DataFrame:
    """The best `k` of each query's candidates, with their `rank`."""
    best = top_per_group(found, ["query_id"], [desc("similarity"), "item_id"], max_k)
    return best.filter(col("rank") <= col("k")).select(
        "query_id", "rank", "item_id", "similarity"
    )


def candidates(
    queries: DataFrame,
    corpus: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_QUERIES,
    tile_rows: int = TILE_ROWS,
    unpack: Unpack = as_directions,
) -> DataFrame:
    """Every block's best `k` items per query, which together hold the true best `k`.

    An item with several vectors scores by its best one in each block. Up to `broadcast_limit`
    queries are sent to the corpus where it lies, unless they name too many cells. Beyond that, both
    sides are shuffled into tiles.
    """
    block_rows = (
        min(tile_rows, QUERIES_PER_CELL_TILE) if "cell" in corpus.columns else tile_rows
    )
    if "cell" not in corpus.columns:
        queries, corpus = in_one_cell(queries, corpus)
    elif (
        broadcast_limit
        and (queries.agg(F.sum(size("cells"))).first()[0] or 0) > MAX_BROADCAST_PROBES
    ):
        broadcast_limit = 0
    queries = queries.select("query_id", "k", "embedding", "cells")
    schema = (
        StructType()
        .add("query_id", queries.schema["query_id"].dataType)
        .add("k", schemas.INT)
        .add("item_id", corpus.schema["item_id"].dataType)
        .add("similarity", schemas.DOUBLE)
    )
    compare = partial(_best_matches, unpack)
    return compare_by_cell(
        queries, corpus, compare, schema, broadcast_limit, block_rows, tile_rows
    )


def similarity_steps(cosines: np.ndarray) -> np.ndarray:
    """Cosines in whole millionths. Their last digits depend on a row's place in its batch, and must not break ties."""
    scaled = cosines * _SIMILARITY_STEPS
    return (scaled + np.copysign(0.5, scaled)).astype(np.int64)


def _best_matches(
    unpack: Unpack, queries: pa.Table, corpus: pa.Table
) -> Iterator[pa.RecordBatch]:
    by_id = pc.sort_indices(corpus["item_id"]).to_numpy()
    ids = corpus["item_id"].take(by_id).combine_chunks()
    vectors = unpack(corpus["embedding"].take(by_id))
    starts = run_starts([ids])
    items = len(starts)
    for block in queries.combine_chunks().to_batches(_QUERIES_PER_PRODUCT):
        steps = similarity_steps(as_directions(block["embedding"]) @ vectors.T)
        if items < len(ids):
            steps = np.maximum.reduceat(steps, starts, axis=1)
        # One integer orders by similarity and then by id, so any number of equal vectors is cut exactly at k.
        order = np.arange(items) - steps * items
        k = block["k"].to_numpy()
        width = min(items, k.max())
        best = np.sort(np.partition(order, width - 1, axis=1)[:, :width])
        wanted = np.arange(width) < k[:, None]
        asker, (negated, item) = np.nonzero(wanted)[0], np.divmod(best[wanted], items)
        yield pa.record_batch(
            {
                "query_id": block["query_id"].take(asker),
                "k": block["k"].take(asker),
                "item_id": ids.take(starts[item]),
                "similarity": -negated / _SIMILARITY_STEPS,
            }
        )
