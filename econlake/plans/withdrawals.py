"""Delete reports from the stored corpus, touching only the partitions that contain them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from econlake import schemas
from econlake.operators import gram_lists, reports, vector_table
from econlake.operators.vector_table import VECTOR_KEY
from econlake.plans.codes import QuantizedVectorStore
from econlake.plans.indexes import SEARCH_INDEX, StoredVectorIndex
from econlake.plans.lake import Lake
from econlake.plans.text_indexes import get_chunk_indexes
from econlake.session import materialize, run_concurrently

REPORT_TABLES = ("metadata", "chunks", "vectors")


def withdraw_gone_reports(lake: Lake, downloads: DataFrame) -> DataFrame:
    """Run `withdraw` on the reports whose latest downloads show that their text was removed upstream."""
    return withdraw(
        lake, reports.find_gone_reports(reports.current(lake.reports.read()), downloads)
    )


def withdraw(lake: Lake, doc_ids: DataFrame) -> DataFrame:
    """Delete the metadata, chunks and chunk vectors of each `doc_id`, and return its deleted row counts.

    The reports are first removed from any existing search indexes. Metadata is deleted last, so after
    an interruption the next run selects the same reports and completes the deletion.
    """
    doc_ids = materialize(
        doc_ids.select("doc_id").dropna().distinct(), "withdrawn-reports"
    )
    metadata, chunks, vectors = (
        table.around(doc_ids) for table in (lake.reports, lake.chunks, lake.vectors)
    )
    deleted_counts = materialize(
        doc_ids.join(
            count_rows_per_report(metadata, chunks, vectors), "doc_id", "left"
        ).fillna(0),
        "withdrawn",
    )
    report_vectors = vectors.withColumn("doc_id", vector_table.extract_doc_id()).join(
        doc_ids, "doc_id", "left_semi"
    )
    vector_keys = materialize(report_vectors.select(VECTOR_KEY), "withdrawn-vectors")

    for index in (
        StoredVectorIndex(lake, SEARCH_INDEX),
        QuantizedVectorStore(lake, SEARCH_INDEX),
    ):
        if index.exists() and not vector_keys.isEmpty():
            index.update(
                vector_keys.withColumn("embedding", lit(None).cast(schemas.VECTOR))
            )
    chunk_ids = chunks.join(doc_ids, "doc_id", "left_semi").select(
        col("chunk_id").alias("item_id")
    )
    for text_index in get_chunk_indexes(lake):
        text_index.update(
            gram_lists.chunk_texts(
                lake.chunks.read().join(doc_ids, "doc_id", "left_anti")
            ),
            chunk_ids,
        )

    run_concurrently(
        lake.spark,
        partial(lake.vectors.remove, vector_keys),
        partial(lake.chunks.remove, doc_ids),
    )
    lake.reports.remove(doc_ids)
    return deleted_counts


def count_rows_per_report(
    metadata: DataFrame, chunks: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Count rows per `doc_id` in each of the three tables, including duplicates."""
    doc_id_dfs = (
        metadata.select("doc_id"),
        chunks.select("doc_id"),
        vectors.select(vector_table.extract_doc_id()),
    )
    metadata_df, chunks_df, vectors_df = (
        df.withColumn("table", lit(name)) for name, df in zip(REPORT_TABLES, doc_id_dfs)
    )
    counts = (count_if(col("table") == name).alias(name) for name in REPORT_TABLES)
    return metadata_df.union(chunks_df).union(vectors_df).groupBy("doc_id").agg(*counts)
