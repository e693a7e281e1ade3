"""Blockwise comparison of queries against a corpus, without materializing the pairs as rows.

Each query lists the `cells` to probe, and each corpus row belongs to one `cell`.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from econlake.functions.batches import map_batches
from econlake.functions.vectors import group_indices_by_value
from econlake.session import collect_if_small, materialize, ensure_min_partitions

CompareFn = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]


def assign_single_cell(
    queries: DataFrame, corpus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign both sides to a single cell so that every query is compared with the entire corpus."""
    single_cell = array(lit(0))
    return queries.withColumn("cells", single_cell), corpus.withColumn(
        "cell", explode(single_cell)
    )


def compare_by_cell(
    queries: DataFrame,
    corpus: DataFrame,
    compare_fn: CompareFn,
    schema: StructType,
    broadcast_limit: int,
    block_rows: int,
    shard_rows: int,
) -> DataFrame:
    """Apply `compare_fn(queries, corpus rows)`, comparing each query with each row in its cells exactly once.

    `compare_fn` receives non-empty tables from a single cell. Up to `broadcast_limit` queries are
    broadcast to avoid shuffling the corpus. Above that limit, both sides are shuffled into tiles of
    about `block_rows` queries by `shard_rows` corpus rows, so a skewed cell is split into many small tiles.
    """
    collected_queries = collect_if_small(queries, broadcast_limit)
    if collected_queries is None:
        return _compare_by_tiles(
            queries, corpus, compare_fn, schema, block_rows, shard_rows
        )
    return _compare_by_broadcast(collected_queries, corpus, compare_fn, schema)


def _compare_by_broadcast(
    queries: pa.Table, corpus: DataFrame, compare_fn: CompareFn, schema: StructType
) -> DataFrame:
    probed_cells = queries["cells"].combine_chunks()
    query_indices = pc.list_parent_indices(probed_cells).to_numpy()
    queries_by_cell = {
        cell: query_indices[positions]
        for cell, positions in group_indices_by_value(probed_cells.flatten())
    }
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(
        (queries.drop_columns("cells").combine_chunks(), queries_by_cell)
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_queries, indices_by_cell = broadcast_queries.value
        for batch in batches:
            for cell, corpus_indices in group_indices_by_value(batch["cell"]):
                yield from compare_fn(
                    all_queries.take(indices_by_cell[cell]),
                    pa.table(batch.take(corpus_indices)),
                )

    return map_batches(
        corpus.where(col("cell").isin(list(queries_by_cell))), compare_batches, schema
    )


def _compare_by_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    compare_fn: CompareFn,
    schema: StructType,
    block_rows: int,
    shard_rows: int,
) -> DataFrame:
    exploded_queries = (
        ensure_min_partitions(queries)
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    block_counts = exploded_queries.groupBy("cell").agg(
        ceil(count("*") / block_rows).cast("int").alias("_blocks")
    )
    shard_counts = corpus.groupBy("cell").agg(
        ceil(count("*") / shard_rows).cast("int").alias("_shards")
    )
    tile_layout = materialize(block_counts.join(shard_counts, "cell"), "tiles")
    arrow_schema = to_arrow_schema(schema)

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        hash_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, (ArrayType, BinaryType))
        ]
        tiled = (
            df.join(tile_layout, "cell")
            .withColumn(salt_col, pmod(F.hash(*hash_cols), col(f"{salt_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
        )
        return tiled.select("_block", "_shard", *df.columns).groupBy(
            "cell", "_block", "_shard"
        )

    def compare_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            compare_fn(block, shard) if block.num_rows and shard.num_rows else [],
            arrow_schema,
        )

    query_tiles = group_by_tile(exploded_queries, "_block", "_shard")
    return query_tiles.cogroup(group_by_tile(corpus, "_shard", "_block")).applyInArrow(
        compare_tile, schema
    )
