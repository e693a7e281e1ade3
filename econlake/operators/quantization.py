"""Vectors as 96-byte codes, and searches that shortlist from the codes and then read only a few full vectors.

Each `ref_type` has a codebook of its own, as one row of a table.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from econlake import schemas
from econlake.functions.batches import batch_function
from econlake.functions.codebooks import Codebook
from econlake.functions.vectors import (
    as_directions,
    as_vectors,
    cosine,
    fingerprint,
    pack,
)
from econlake.operators import neighbors
from econlake.operators.joins import never_broadcast
from econlake.operators.ranking import sample_per_group
from econlake.operators.tiles import compare_by_cell
from econlake.operators.vector_index import TRIALS
from econlake.session import materialize

# The most vectors of one type that its codebook is learned from: 32 for each of 256 centres, and 50 MB in a task.
SAMPLE_ROWS = 8_192
SHORTLIST = 100
TARGET_RECALL = 0.99
# A codebook takes up to 2.4 MB at 768 dimensions.
MAX_BROADCAST_CODEBOOKS = 16

_VECTORS_AT_ONCE = 2_048


def fit(
    vectors: DataFrame,
    k: int,
    sample_rows: int = SAMPLE_ROWS,
    target: float = TARGET_RECALL,
) -> DataFrame:
    """One codebook for each type of the usable vectors, learned in a task from at most `sample_rows` of them.

    Its `probes` is the number of coarse cells that held the share `target` of `k` true neighbours in the sample.
    """
    stored = to_arrow_schema(schemas.CODEBOOKS)

    def learn(sample: pa.Table) -> pa.Table:
        directions = as_directions(sample.sort_by("rank")["embedding"])
        codebook = Codebook.fit(directions)
        matrices = {
            name: [matrix.astype(np.float32).tobytes()]
            for name, matrix in codebook._asdict().items()
        }
        probes = codebook.probes_for_recall(directions, k, target, TRIALS)
        return pa.table(
            {"ref_type": sample["ref_type"][:1], "probes": [probes], **matrices}, stored
        )

    sample = sample_per_group(
        vectors.select("ref_type", "ref_id", "embedding"),
        "ref_type",
        "ref_id",
        sample_rows,
    )
    return sample.groupBy("ref_type").applyInArrow(learn, schemas.CODEBOOKS)


def encode(
    vectors: DataFrame,
    codebooks: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_CODEBOOKS,
) -> DataFrame:
    """The `code` and coarse `cell` of every usable vector whose type has a codebook. Equal vectors get equal codes.

    The vector's `fingerprint` tells later whether the code still stands for it.
    """

    def codes_of(codebook: Codebook, batch: pa.RecordBatch) -> dict:
        codes = codebook.encode(as_directions(batch["embedding"]))
        packed = pa.array(map(bytes, codes), pa.binary())
        return {
            "cell": codes[:, 0].astype(np.int32),
            "code": packed,
            "fingerprint": batch["fingerprint"],
        }

    given = vectors.select("ref_type", "ref_id", "embedding", fingerprint("embedding"))
    return _by_codebook(given, codebooks, codes_of, schemas.CODES, broadcast_limit)


def decode(
    codes: DataFrame,
    codebooks: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_CODEBOOKS,
) -> DataFrame:
    """Each key and `code`, with the vector that is `restored` from the code and its codebook alone."""

    def restored(codebook: Codebook, batch: pa.RecordBatch) -> dict:
        return {
            "code": batch["code"],
            "restored": as_vectors(codebook.decode(_as_bytes(batch["code"]))),
        }

    given = codes.select("ref_type", "ref_id", "code")
    schema = given.schema.toNullable().add("restored", schemas.VECTOR)
    return _by_codebook(given, codebooks, restored, schema, broadcast_limit)


def shortlists(
    queries: DataFrame,
    codes: DataFrame,
    codebook: Codebook,
    probes: int,
    size: int,
    max_k: int,
) -> DataFrame:
    """For each query, the `size` codes of its `probes` nearest coarse cells that restore to the most similar vectors.

    A shortlist is never shorter than the query's `k`: further cells are probed where the nearest hold too few.
    """
    members = np.zeros(len(codebook.coarse), np.int64)
    for cell, count in codes.groupBy("cell").count().collect():
        members[cell] = count
    shared = queries.sparkSession.sparkContext.broadcast(tuple(codebook))

    @batch_function(ArrayType(schemas.INT))
    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        orders = (
            Codebook(*shared.value)
            .cell_order(as_directions(embeddings))
            .astype(np.int32)
        )
        needed = (members[orders].cumsum(axis=1) < max_k).sum(axis=1) + 1
        return pa.array(
            [order[: max(probes, enough)] for order, enough in zip(orders, needed)],
            pa.list_(pa.int32()),
        )

    def restored_directions(stored: pa.ChunkedArray) -> np.ndarray:
        return as_directions(
            as_vectors(Codebook(*shared.value).decode(_as_bytes(stored)))
        )

    probing = queries.withColumns(
        {"k": greatest("k", lit(size)), "cells": nearest_cells("embedding")}
    )
    corpus = codes.select(
        "cell", col("ref_id").alias("item_id"), col("code").alias("embedding")
    )
    return neighbors.nearest(
        materialize(probing, "probes"),
        corpus,
        max(size, max_k),
        unpack=restored_directions,
    )


def rerank(
    listed: DataFrame, queries: DataFrame, vectors: DataFrame, max_k: int
) -> DataFrame:
    """Each query's `k` best of its listed items, by the true similarity of their vectors (`ref_id`, `embedding`)."""
    wanted = vectors.withColumnRenamed("ref_id", "item_id").join(
        listed, "item_id", "left_semi"
    )
    # Written out, so that the task that compares the vectors needs no second Python worker to pack them.
    stored = materialize(
        wanted.select("item_id", pack("embedding").alias("stored")), "listed-vectors"
    )
    asked = materialize(
        queries.select("query_id", "k", pack("embedding").alias("asked")),
        "asked-vectors",
    )
    pairs = (
        listed.select("query_id", "item_id")
        .join(never_broadcast(stored), "item_id")
        .join(asked, "query_id")
        .select(
            "query_id",
            "k",
            "item_id",
            F.round(cosine("asked", "stored"), 6).alias("similarity"),
        )
    )
    return neighbors.ranked(pairs, max_k)


def _by_codebook(
    rows: DataFrame,
    codebooks: DataFrame,
    columns: Callable[[Codebook, pa.RecordBatch], dict],
    schema: StructType,
    broadcast_limit: int,
) -> DataFrame:
    """The key of each row, and the columns that are made of it with its type's codebook."""

    def apply(own: pa.Table, block: pa.Table) -> Iterator[pa.RecordBatch]:
        codebook = Codebook.from_bytes(**own.select(Codebook._fields).to_pylist()[0])
        for batch in block.to_batches(_VECTORS_AT_ONCE):
            yield pa.record_batch(
                {name: batch[name] for name in ("ref_type", "ref_id")}
                | columns(codebook, batch)
            )

    by_type = codebooks.withColumn("cells", array("ref_type")), rows.withColumn(
        "cell", col("ref_type")
    )
    return compare_by_cell(
        *by_type,
        apply,
        schema,
        broadcast_limit,
        block_rows=1,
        shard_rows=neighbors.TILE_ROWS,
    )


def _as_bytes(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
