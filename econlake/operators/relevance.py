"""BM25 over stemmed terms (Robertson and Zaragoza, 2009), and reciprocal-rank fusion (Cormack et al., 2009)."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    ln,
    size,
    sort_array,
    struct,
)

from econlake.functions.batches import limit_batch_size
from econlake.functions.stemming import stems
from econlake.functions.text import terms
from econlake.operators import max_score
from econlake.operators.joins import prefilter_by_values, skew_join
from econlake.operators.ranking import top_n_per_group
from econlake.session import materialize

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# A hit at rank r contributes 1 / (RRF_K + r) to the fused score.
RRF_K = 60


class TermIndex(NamedTuple):
    """Inverted index: `postings` has one row per term and item, and `statistics` has one row per term."""

    postings: DataFrame
    statistics: DataFrame


def postings(items: DataFrame) -> DataFrame:
    """Return the frequency (`times`) of each stemmed `term` in each item's `text`, and the item's `length` in terms."""
    stemmed = limit_batch_size(items).select(
        "item_id", stems(terms("text")).alias("terms")
    )
    # explode_outer stops Spark from stemming every text a second time to check for an empty array.
    occurrences = stemmed.select(
        "item_id", size("terms").alias("length"), explode_outer("terms").alias("term")
    )
    return (
        occurrences.dropna(subset="term")
        .groupBy("term", "item_id", "length")
        .agg(count("*").alias("times"))
    )


def term_counts(texts: DataFrame) -> DataFrame:
    """Return the frequency (`times`) of each stemmed `term` per `item_id`, summed over the item's `text` rows."""
    return postings(texts).groupBy("term", "item_id").agg(F.sum("times").alias("times"))


def statistics(term_postings: DataFrame, items: int) -> DataFrame:
    """Return each term's document frequency (`holders`), with the corpus size (`items`) and `mean_length`.

    The corpus size and mean length include items that have no terms.
    """
    mean_length = (term_postings.agg(F.sum("times")).first()[0] or 0) / max(items, 1)
    doc_freqs = term_postings.groupBy("term").agg(count("*").alias("holders"))
    return doc_freqs.withColumns(
        {"items": lit(items).cast("long"), "mean_length": lit(mean_length)}
    )


def search_all_terms(searches: DataFrame, index: TermIndex, limit: int) -> DataFrame:
    """Return each search's top `limit` items containing every stemmed term of `q`, as `rank`, `item_id` and `score`.

    The score is BM25 rounded to six decimals, with ties broken by lowest id. A `q` without terms matches
    nothing. Searches with the same terms are evaluated once. Candidates come from the posting list of the
    rarest term, and the remaining terms are looked up by item.
    """
    queries = _extract_query_terms(searches)
    query_terms = (
        queries.select("needed").distinct().withColumn("term", explode("needed"))
    )
    posting_lists = prefilter_by_values(index.postings, query_terms, "term")

    term_stats = sort_array(
        collect_list(struct("holders", "term", _idf().alias("rarity"), "mean_length"))
    )
    query_stats = (
        query_terms.join(index.statistics, "term")
        .groupBy("needed")
        .agg(term_stats.alias("known"))
    )
    rarest_terms = query_stats.filter(size("known") == size("needed")).withColumn(
        "term", get("known", 0)["term"]
    )

    score = F.round(F.sum(_bm25_term_score(col("rarity"))), 6)
    scored = (
        skew_join(posting_lists, rarest_terms, ["term"])
        .select("needed", "item_id", inline("known"))
        .join(posting_lists, ["item_id", "term"])
        .groupBy("needed", "item_id")
        .agg(score.alias("score"), count("*").alias("present"))
        .filter(col("present") == size("needed"))
    )
    ranked = top_n_per_group(scored, ["needed"], [desc("score"), "item_id"], limit)
    return skew_join(queries, ranked, ["needed"]).select(
        "query_id", "rank", "item_id", "score"
    )


def search_any_term(
    searches: DataFrame, term_postings: DataFrame, items: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Like `search_all_terms`, but match items containing any term of `q`, which suits full-sentence queries.

    `items` has one row per item with its `length`, and `term_postings` holds their postings. Also returns the
    query plan: each indexed `term` of each search, and whether its posting list was scanned (`walked`) or only probed.
    """
    queries = _extract_query_terms(searches)
    unique_queries = queries.groupBy("needed").agg(F.min("query_id").alias("search"))
    query_terms = materialize(
        unique_queries.select("search", explode("needed").alias("term")), "wanted-terms"
    )
    item_count, mean_length = items.agg(count("*"), avg("length")).first()

    posting_lists = materialize(
        prefilter_by_values(term_postings, query_terms, "term").join(
            query_terms, "term", "left_semi"
        ),
        "term-lists",
    )
    term_stats = posting_lists.groupBy("term").agg(count("*").alias("holders"))
    term_stats = term_stats.withColumns(
        {"items": lit(item_count), "mean_length": lit(mean_length or 1.0)}
    )
    weights = skew_join(posting_lists, term_stats, ["term"]).select(
        "term", "item_id", _bm25_term_score(_idf()).alias("weight")
    )

    query_mapping = skew_join(queries, unique_queries, ["needed"]).drop("needed")
    results = max_score.search(query_terms, materialize(weights, "term-weights"), limit)
    hits, plan = (skew_join(query_mapping, df, ["search"]) for df in results)
    return hits.select("query_id", "rank", "item_id", "score"), plan.select(
        "query_id", "term", "walked"
    )


def fuse_rankings(limit: int, **rankings: DataFrame) -> DataFrame:
    """Merge named rankings of `query_id`, `item_id` and `rank` by their reciprocal-rank fusion `score`.

    Each input's rank is kept as `<name>_rank`, along with its other columns; these are null for items
    missing from that ranking. Scores are rounded to nine decimals, with ties broken by lowest id.
    """
    merged, *others = (
        ranking.withColumnRenamed("rank", f"{name}_rank")
        for name, ranking in rankings.items()
    )
    for ranking in others:
        merged = merged.join(ranking, ["query_id", "item_id"], "full")
    rrf_score = sum(
        coalesce(1 / (RRF_K + col(f"{name}_rank")), lit(0.0)) for name in rankings
    )
    scored = merged.withColumn("score", F.round(rrf_score, 9))
    return top_n_per_group(scored, ["query_id"], [desc("score"), "item_id"], limit)


def _extract_query_terms(searches: DataFrame) -> DataFrame:
    query_terms = sort_array(array_distinct(stems(terms("q"))))
    return materialize(
        limit_batch_size(searches).select("query_id", query_terms.alias("needed")),
        "search-terms",
    )


def _idf() -> Column:
    doc_freq = col("holders")
    return ln(1 + (col("items") - doc_freq + 0.5) / (doc_freq + 0.5))


def _bm25_term_score(idf: Column) -> Column:
    term_freq = col("times")
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / col("mean_length"))
    return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
