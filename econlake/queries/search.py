"""Queries that serve saved search requests and find similar indicators and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from econlake.functions.vectors import cosine, is_usable
from econlake.operators import citations, gram_lists, search
from econlake.operators.quantization import SHORTLIST_SIZE
from econlake.operators.vector_index import recall
from econlake.operators.vector_table import (
    CHUNK_REF_TYPE,
    INDICATOR_REF_TYPE,
    VECTOR_KEY,
    filter_searchable,
)
from econlake.plans import increments, serving
from econlake.plans.codes import QuantizedVectorStore
from econlake.plans.indexes import ALL_TYPES, StoredVectorIndex
from econlake.plans.lake import Lake
from econlake.plans.text_indexes import GramIndex, TermLists
from econlake.plans.vectors import prune_orphans, sync_index, upsert, upsert_and_index
from econlake.queries.common import create_lake_with_vectors, read_reports
from econlake.session import materialize
from econlake.sources.inputs import read_input


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 indicators per query whose name or description contains the query text."""
    return search.search_by_substring(
        _load_valid_searches(spark, data_dir, need_embedding=False),
        _read_indicator_catalog(spark, data_dir),
    )


def maintain_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an n-gram index of stored chunks, update it with downloaded report versions, and run substring search."""
    lake = Lake.scratch(spark, chunks=read_input(spark, data_dir, "bronze_chunks"))
    index = GramIndex.of_chunks(lake)
    index.update(gram_lists.chunk_texts(lake.chunks.read()))
    downloads = read_input(spark, data_dir, "report_texts")
    changes = increments.ingest_indexed_texts(
        lake, index, read_reports(spark, data_dir), downloads
    )
    hits = index.search(
        _load_valid_searches(spark, data_dir, need_embedding=False)
    ).join(changes, "item_id", "left")
    change_type = when(col("rank") > 0, coalesce("change", lit("kept")))
    return hits.select(
        "query_id",
        "rank",
        "total",
        col("item_id").alias("chunk_id"),
        change_type.alias("change"),
    )


def maintain_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stemmed term index of stored chunks, update it with downloaded report versions, and rank by BM25."""
    lake = Lake.scratch(spark, chunks=read_input(spark, data_dir, "bronze_chunks"))
    index = TermLists.of_chunks(lake)
    searches = _load_valid_searches(spark, data_dir, need_embedding=False)
    index.update(gram_lists.chunk_texts(lake.chunks.read()))
    downloads = read_input(spark, data_dir, "report_texts")
    changes = increments.ingest_indexed_texts(
        lake, index, read_reports(spark, data_dir), downloads
    )
    hits = search.limit_to_max_hits(index.search(searches), searches).join(
        changes, "item_id", "left"
    )
    change_type = coalesce("change", lit("kept")).alias("change")
    return hits.select(
        "query_id", "rank", col("item_id").alias("chunk_id"), "score", change_type
    )


def indexed_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the substring match count and first 50 indicators per query, using an n-gram index of the catalog."""
    index = GramIndex.of_catalog(Lake.scratch(spark))
    index.update(gram_lists.catalog_texts(_read_indicator_catalog(spark, data_dir)))
    return index.search(
        _load_valid_searches(spark, data_dir, need_embedding=False)
    ).withColumnRenamed("item_id", "indicator_code")


def ranked_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators and reports that contain all terms of each query, ranked by term frequency."""
    searches = _load_valid_searches(spark, data_dir, need_embedding=False)
    return search.search_by_terms(
        searches,
        _read_indicator_catalog(spark, data_dir),
        read_reports(spark, data_dir),
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest catalog indicators for each query by exact cosine similarity."""
    return search.find_nearest_indicators(
        _load_valid_searches(spark, data_dir),
        _read_vector_store(spark, data_dir),
        _read_indicator_catalog(spark, data_dir),
    )


def chunk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest report chunks for each query by exact cosine similarity."""
    return search.find_nearest_chunks(
        _load_valid_searches(spark, data_dir), _read_vector_store(spark, data_dir)
    )


def pruned_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact nearest catalog indicators for each query, pruning index cells that cannot contain a hit."""
    index = StoredVectorIndex(Lake.scratch(spark), "indicators")
    index.build(
        search.indicator_vectors(
            _read_vector_store(spark, data_dir),
            _read_indicator_catalog(spark, data_dir),
        )
    )
    return index.search_exactly(
        INDICATOR_REF_TYPE, _load_valid_searches(spark, data_dir)
    ).withColumnRenamed("item_id", "indicator_code")


def pruned_chunk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact nearest report chunks for each query, pruning index cells that cannot contain a hit."""
    index = StoredVectorIndex(Lake.scratch(spark), "chunks")
    index.build(filter_searchable(_read_vector_store(spark, data_dir), CHUNK_REF_TYPE))
    return index.search_exactly(
        CHUNK_REF_TYPE, _load_valid_searches(spark, data_dir)
    ).withColumnRenamed("item_id", "chunk_id")


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest indicators for each query, followed by any substring matches not already included."""
    searches = serving.prepare_searches(
        Lake.scratch(spark), read_input(spark, data_dir, "search_requests")
    )
    return search.hybrid(
        searches,
        _read_vector_store(spark, data_dir),
        _read_indicator_catalog(spark, data_dir),
    )


def fused_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indicators for each query by fusing stemmed text relevance with vector similarity."""
    lake = Lake.scratch(spark)
    searches = serving.prepare_searches(
        lake, read_input(spark, data_dir, "search_requests"), need_embedding=False
    )
    return serving.run_hybrid_search(
        lake,
        searches,
        _read_vector_store(spark, data_dir),
        _read_indicator_catalog(spark, data_dir),
    )


def fused_chunk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank report chunks for each query by fusing BM25 (matching any query term) with vector similarity."""
    lake = Lake.scratch(spark)
    chunks = read_input(spark, data_dir, "bronze_chunks")
    searches = serving.prepare_searches(
        lake, read_input(spark, data_dir, "search_requests"), need_embedding=False
    )
    return serving.run_hybrid_chunk_search(
        lake, searches, _read_vector_store(spark, data_dir), chunks
    )


def unified_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indicators and reports together by semantic similarity, scoring each report by its most similar chunk."""
    return search.unified(
        _load_valid_searches(spark, data_dir),
        _read_vector_store(spark, data_dir),
        _read_indicator_catalog(spark, data_dir),
        read_input(spark, data_dir, "bronze_chunks"),
        read_reports(spark, data_dir),
    )


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all usable vectors into index cells by cosine similarity and return each vector's cell assignment."""
    usable_vectors = _read_vector_store(spark, data_dir).filter(is_usable("embedding"))
    return (
        StoredVectorIndex(Lake.scratch(spark), "vectors")
        .build(usable_vectors)
        .members.drop("embedding")
    )


def approx_semantic_search(
    spark: SparkSession, data_dir: str, probes: int | None = None
) -> DataFrame:
    """Return the approximate nearest catalog indicators for each query by probing a subset of index cells."""
    index = StoredVectorIndex(Lake.scratch(spark), "indicators")
    index.build(
        search.indicator_vectors(
            _read_vector_store(spark, data_dir),
            _read_indicator_catalog(spark, data_dir),
        ),
        tune_for=[INDICATOR_REF_TYPE],
    )
    return index.search(
        INDICATOR_REF_TYPE, _load_valid_searches(spark, data_dir), probes
    ).withColumnRenamed("item_id", "indicator_code")


def approx_chunk_search(
    spark: SparkSession, data_dir: str, probes: int | None = None
) -> DataFrame:
    """Return the approximate nearest report chunks for each query by probing a subset of index cells."""
    index = StoredVectorIndex(Lake.scratch(spark), "chunks")
    index.build(
        filter_searchable(_read_vector_store(spark, data_dir), CHUNK_REF_TYPE),
        tune_for=[CHUNK_REF_TYPE],
    )
    return index.search(
        CHUNK_REF_TYPE, _load_valid_searches(spark, data_dir), probes
    ).withColumnRenamed("item_id", "chunk_id")


def approx_search_recall(
    spark: SparkSession, data_dir: str, probes: int | None = None
) -> DataFrame:
    """Compute per-query recall of approximate chunk search against exact search, counting ties as correct."""
    return recall(
        approx_chunk_search(spark, data_dir, probes), chunk_search(spark, data_dir)
    )


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each usable vector to a 96-byte code and return the code, its reconstruction and cosine fidelity."""
    quantized_store = QuantizedVectorStore(Lake.scratch(spark), "vectors")
    vectors = _read_vector_store(spark, data_dir)
    quantized_store.build(vectors)
    # Use a sort-merge join to avoid a broadcast: vectors can be far larger in memory than on disk.
    joined = quantized_store.restored().join(vectors.hint("merge"), VECTOR_KEY)
    return joined.select(
        *VECTOR_KEY,
        "code",
        "restored",
        cosine("embedding", "restored").alias("fidelity")
    )


def compressed_chunk_search(
    spark: SparkSession, data_dir: str, shortlist: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return approximate nearest chunks per query: shortlist by quantized code, then rerank by the original vectors."""
    quantized_store = QuantizedVectorStore(Lake.scratch(spark), "chunks")
    vectors = _read_vector_store(spark, data_dir)
    quantized_store.build(filter_searchable(vectors, CHUNK_REF_TYPE))
    return quantized_store.search(
        CHUNK_REF_TYPE, _load_valid_searches(spark, data_dir), vectors, shortlist
    ).withColumnRenamed("item_id", "chunk_id")


def maintain_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored vectors, upsert pending writes into the table and index, and search each vector type."""
    lake = create_lake_with_vectors(spark, data_dir)
    searches = _load_valid_searches(spark, data_dir)
    index = StoredVectorIndex(lake, "vectors")
    index.build(
        _read_vector_store(spark, data_dir).filter(is_usable("embedding")),
        tune_for=[ALL_TYPES],
    )
    valid_writes = upsert_and_index(
        lake, index, read_input(spark, data_dir, "vector_writes")
    )
    hits = index.search_every_type(searches)
    upserted_keys = valid_writes.select(
        *VECTOR_KEY, lit(True).alias("fresh")
    ).distinct()
    flagged_hits = (
        hits.withColumnRenamed("item_id", "ref_id")
        .join(upserted_keys, VECTOR_KEY, "left")
        .fillna({"fresh": False})
    )
    return flagged_hits.select(
        "query_id", "ref_type", "rank", "ref_id", "similarity", "fresh"
    )


def sync_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a stale index after upserts and orphan pruning; return each key's change type and whether it is indexed."""
    lake = create_lake_with_vectors(spark, data_dir)
    index = StoredVectorIndex(lake, "vectors")
    index.build(_read_vector_store(spark, data_dir).filter(is_usable("embedding")))
    upsert(lake, read_input(spark, data_dir, "vector_writes"))
    prune_orphans(
        lake,
        _read_indicator_catalog(spark, data_dir),
        read_input(spark, data_dir, "bronze_chunks"),
    )
    changes = sync_index(index, lake.vectors.read())
    indexed_keys = index.read().members.select(*VECTOR_KEY, lit(True).alias("indexed"))
    return changes.join(indexed_keys, VECTOR_KEY, "full").fillna(
        {"change": "kept", "indexed": False}
    )


def lookup_similar_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the approximate k nearest neighbors of each requested indicator and each cited report."""
    lake = Lake.scratch(spark)
    chunks = read_input(spark, data_dir, "bronze_chunks")
    vectors = search.item_vectors(
        _read_vector_store(spark, data_dir),
        _read_indicator_catalog(spark, data_dir),
        chunks,
    )
    requested_codes = (
        read_input(spark, data_dir, "serving_requests")
        .filter(col("endpoint") == "indicator")
        .select("code")
    )
    cited_reports = citations.extract_cited_reports(
        read_input(spark, data_dir, "chat_log")
    )
    indicator_neighbors = serving.find_similar_items(
        lake, vectors, "indicator", requested_codes.toDF("item_id"), k
    )
    return indicator_neighbors.union(
        serving.find_similar_items(
            lake, vectors, "document", cited_reports.toDF("item_id"), k
        )
    )


def similar_indicators(
    spark: SparkSession, data_dir: str, probes: int | None = None
) -> DataFrame:
    """Return the approximate top 10 most similar indicators for each catalog indicator."""
    vectors = search.indicator_vectors(
        _read_vector_store(spark, data_dir), _read_indicator_catalog(spark, data_dir)
    )
    return search.similar(vectors, "indicator_code", "similar_code", probes)


def similar_reports(
    spark: SparkSession, data_dir: str, probes: int | None = None
) -> DataFrame:
    """Return the approximate top 10 most similar reports for each report, based on their chunk embeddings."""
    vectors = search.report_vectors(
        _read_vector_store(spark, data_dir),
        read_input(spark, data_dir, "bronze_chunks"),
    )
    return search.similar(
        materialize(vectors, "report-vectors"), "doc_id", "similar_doc_id", probes
    )


def _load_valid_searches(
    spark: SparkSession, data_dir: str, need_embedding: bool = True
) -> DataFrame:
    return search.validate_searches(
        read_input(spark, data_dir, "search_requests"), need_embedding
    ).valid


def _read_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "vector_store")


def _read_indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "indicator_catalog")
