"""Batch lexical, semantic and hybrid search over indicators and reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    isnull,
    least,
    length,
    lit,
    lower,
    row_number,
    when,
)

from econlake.functions.vectors import is_usable
from econlake.operators import lexical, neighbors, relevance, vector_index
from econlake.operators.centres import compute_centroids
from econlake.operators.joins import skew_join
from econlake.operators.ranking import top_n_per_group
from econlake.operators.validation import ValidationResult, validate
from econlake.operators.vector_table import (
    CHUNK_REF_TYPE,
    INDICATOR_REF_TYPE,
    filter_searchable,
)

MAX_QUERY_LENGTH = 500
DEFAULT_HITS = 10
MAX_HITS = 50
HYBRID_SEMANTIC_HITS = 10
SIMILAR_ITEMS = 10
ITEM_TYPES = ("indicator", "document")

# Unit vectors that cancel out leave only floating-point error below this threshold.
_NOISE_THRESHOLD = 1e-14


def validate_searches(
    searches: DataFrame, need_embedding: bool = True
) -> ValidationResult:
    """Fill in the default `max_hits`, and reject searches that are out of range or lack a required embedding."""
    rules = {
        "bad_query": length("q").between(1, MAX_QUERY_LENGTH),
        "bad_max_hits": col("max_hits").between(1, MAX_HITS),
    }
    if need_embedding:
        rules["no_embedding"] = is_usable("embedding")
    return validate(searches.fillna({"max_hits": DEFAULT_HITS}), **rules)


def to_knn_queries(searches: DataFrame) -> DataFrame:
    """Convert valid searches to the input schema of the nearest-neighbour operators."""
    return searches.select("query_id", col("max_hits").alias("k"), "embedding")


def limit_to_max_hits(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Keep the hits whose `rank` is within their search's `max_hits`."""
    return (
        hits.join(searches.select("query_id", "max_hits"), "query_id")
        .filter("rank <= max_hits")
        .drop("max_hits")
    )


def indicator_vectors(vectors: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the searchable vectors of catalog indicators, so that orphaned vectors cannot displace valid hits."""
    return filter_searchable(vectors, INDICATOR_REF_TYPE).join(
        indicators, col("ref_id") == col("indicator_code"), "left_semi"
    )


def get_chunk_vectors(vectors: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the searchable vectors of stored chunks, one row per report (`doc_id`) containing the chunk."""
    chunk_reports = (
        chunks.filter(col("doc_id") != "")
        .select(col("chunk_id").alias("ref_id"), "doc_id")
        .distinct()
    )
    return filter_searchable(vectors, CHUNK_REF_TYPE).join(chunk_reports, "ref_id")


def report_vectors(vectors: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the centroid of each report's (`ref_id`) chunk vectors, dropping reports whose vectors cancel out."""
    centroids = compute_centroids(get_chunk_vectors(vectors, chunks), ["doc_id"])
    is_nonzero = (array_max("embedding") > _NOISE_THRESHOLD) | (
        array_min("embedding") < -_NOISE_THRESHOLD
    )
    return centroids.filter(is_nonzero).select(
        col("doc_id").alias("ref_id"), "embedding"
    )


def item_vectors(
    vectors: DataFrame, indicators: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return one vector per catalog indicator and per report, with one of ITEM_TYPES as its `ref_type`."""
    indicator_items = indicator_vectors(vectors, indicators).withColumn(
        "ref_type", lit("indicator")
    )
    # The shuffle puts averaging and indexing in separate stages, so indexing tasks need no second Python worker.
    report_items = report_vectors(vectors, chunks).hint("rebalance", "ref_id")
    return indicator_items.unionByName(
        report_items.withColumn("ref_type", lit("document"))
    )


def search_by_substring(searches: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the first 50 indicators, by code, whose name or description contains `q`, ignoring case."""
    hits = _find_matching_codes(searches, indicators).join(indicators, "indicator_code")
    return hits.select(
        "query_id",
        "rank",
        "indicator_code",
        "indicator_name",
        "description",
        "category",
    )


def search_by_terms(
    searches: DataFrame, indicators: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the indicators and reports containing every term of `q`, ranked by term frequency within each type."""

    def to_items(
        df: DataFrame, hit_type: str, id_col: str, *text_cols: str
    ) -> DataFrame:
        text = concat_ws(" ", *text_cols)
        return df.select(
            lit(hit_type).alias("hit_type"),
            col(id_col).alias("hit_id"),
            text.alias("text"),
        )

    corpus = to_items(
        indicators, "indicator", "indicator_code", "indicator_name", "description"
    ).unionByName(to_items(reports, "document", "doc_id", "title", "abstract"))
    return lexical.rank_by_terms(searches, corpus, MAX_HITS)


def find_nearest_indicators(
    searches: DataFrame, vectors: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the catalog indicators nearest to each search, by exact cosine similarity."""
    hits = _find_nearest_codes(to_knn_queries(searches), vectors, indicators).join(
        indicators, "indicator_code"
    )
    return hits.select(
        "query_id", "rank", "indicator_code", "indicator_name", "category", "similarity"
    )


def find_nearest_chunks(searches: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the chunks nearest to each search, by exact cosine similarity."""
    corpus = filter_searchable(vectors, CHUNK_REF_TYPE).select(
        col("ref_id").alias("item_id"), "embedding"
    )
    return neighbors.nearest(
        to_knn_queries(searches), corpus, MAX_HITS
    ).withColumnRenamed("item_id", "chunk_id")


def hybrid(searches: DataFrame, vectors: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return up to ten nearest indicators followed by the remaining substring matches, limited to `max_hits`."""
    queries = to_knn_queries(searches).withColumn(
        "k", least("k", lit(HYBRID_SEMANTIC_HITS))
    )
    lexical_hits = _find_matching_codes(searches, indicators).select(
        "query_id", "indicator_code"
    )
    # Only semantic hits have a similarity, so they take precedence over lexical duplicates and sort first.
    rank_window = Window.partitionBy("query_id").orderBy(
        desc_nulls_last("similarity"), "indicator_code"
    )
    is_lexical = isnull("similarity")
    return (
        _find_nearest_codes(queries, vectors, indicators)
        .unionByName(lexical_hits, allowMissingColumns=True)
        .repartition("query_id")
        .groupBy("query_id", "indicator_code")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("rank", row_number().over(rank_window))
        .join(searches.select("query_id", "max_hits"), "query_id")
        .filter(col("rank") <= col("max_hits"))
        .join(indicators, "indicator_code")
        .select(
            "query_id",
            "rank",
            "indicator_code",
            "indicator_name",
            "category",
            when(is_lexical, col("description")).alias("description"),
            "similarity",
            when(is_lexical, "lexical").otherwise("semantic").alias("source"),
        )
    )


def fused(
    searches: DataFrame,
    term_index: relevance.TermIndex,
    vectors: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Fuse the top 50 text matches with up to ten nearest indicators, so that either kind can rank first.

    A search without a usable embedding falls back to text matches only.
    """
    knn_queries = to_knn_queries(searches.filter(is_usable("embedding")))
    knn_queries = knn_queries.withColumn("k", least("k", lit(HYBRID_SEMANTIC_HITS)))
    vector_hits = _find_nearest_codes(knn_queries, vectors, indicators)
    return _fuse_hits(
        searches,
        relevance.search_all_terms(searches, term_index, MAX_HITS),
        vector_hits,
        "indicator_code",
    )


def fused_chunks(
    searches: DataFrame, text_hits: DataFrame, vectors: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Like `fused` for report chunks, combining the given `text_hits` with the 50 nearest stored chunks."""
    semantic_searches = searches.filter(is_usable("embedding")).withColumn(
        "max_hits", lit(MAX_HITS)
    )
    chunk_vectors = vectors.join(
        chunks.select(col("chunk_id").alias("ref_id")), "ref_id", "left_semi"
    )
    return _fuse_hits(
        searches,
        text_hits,
        find_nearest_chunks(semantic_searches, chunk_vectors),
        "chunk_id",
    )


def unified(
    searches: DataFrame,
    vectors: DataFrame,
    indicators: DataFrame,
    chunks: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Rank indicators and reports together by semantic similarity, scoring each report by its best chunk."""

    def find_candidates(
        search_type: str, hit_type: str, corpus: DataFrame
    ) -> DataFrame:
        matching_searches = searches.filter(
            coalesce("search_type", lit("all")).isin("all", search_type)
        )
        return neighbors.candidates(
            to_knn_queries(matching_searches), corpus
        ).withColumn("hit_type", lit(hit_type))

    def select_titles(
        df: DataFrame, hit_type: str, id_col: str, title_col: str
    ) -> DataFrame:
        return df.select(
            lit(hit_type).alias("hit_type"),
            col(id_col).alias("hit_id"),
            col(title_col).alias("title"),
        )

    indicator_corpus = indicator_vectors(vectors, indicators).withColumnRenamed(
        "ref_id", "item_id"
    )
    matched_chunks = skew_join(chunks, reports.select("doc_id"), ["doc_id"])
    report_corpus = get_chunk_vectors(vectors, matched_chunks).withColumnRenamed(
        "doc_id", "item_id"
    )
    scores = (
        find_candidates("indicators", "indicator", indicator_corpus)
        .unionByName(find_candidates("documents", "document", report_corpus))
        .groupBy("query_id", "k", "hit_type", col("item_id").alias("hit_id"))
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_n_per_group(
        scores, ["query_id"], [desc("similarity"), "hit_type", "hit_id"], MAX_HITS
    )
    titles = select_titles(
        indicators, "indicator", "indicator_code", "indicator_name"
    ).unionByName(select_titles(reports, "document", "doc_id", "title"))
    hits = ranked.filter(col("rank") <= col("k")).join(titles, ["hit_type", "hit_id"])
    return hits.select("query_id", "rank", "hit_type", "hit_id", "title", "similarity")


def similar(
    vectors: DataFrame, id_col: str, neighbor_id_col: str, probes: int | None = None
) -> DataFrame:
    """Return ten approximate nearest neighbours of each `ref_id`, excluding itself, using the given column names."""
    similar_items = vector_index.find_similar_items(vectors, SIMILAR_ITEMS, probes)
    return similar_items.withColumnsRenamed(
        {"query_id": id_col, "item_id": neighbor_id_col}
    )


def _find_matching_codes(searches: DataFrame, indicators: DataFrame) -> DataFrame:
    patterns = searches.select("query_id", lower("q").alias("pattern"))
    return skew_join(
        patterns, lexical.match_patterns(patterns, indicators, MAX_HITS), ["pattern"]
    )


def _find_nearest_codes(
    queries: DataFrame, vectors: DataFrame, indicators: DataFrame
) -> DataFrame:
    corpus = indicator_vectors(vectors, indicators).select(
        col("ref_id").alias("item_id"), "embedding"
    )
    return neighbors.nearest(queries, corpus, MAX_HITS).withColumnRenamed(
        "item_id", "indicator_code"
    )


def _fuse_hits(
    searches: DataFrame, text_hits: DataFrame, vector_hits: DataFrame, id_col: str
) -> DataFrame:
    text = text_hits.withColumnRenamed("score", "text_score")
    vector = vector_hits.withColumnRenamed(id_col, "item_id")
    top_hits = limit_to_max_hits(
        relevance.fuse_rankings(MAX_HITS, text=text, vector=vector), searches
    )
    return top_hits.withColumnRenamed("item_id", id_col).select(
        "query_id",
        "rank",
        id_col,
        "score",
        "text_rank",
        "text_score",
        "vector_rank",
        "similarity",
    )
