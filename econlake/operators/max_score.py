"""Exact top-k by summed term weights, using MaxScore to skip common terms' postings (Turtle and Flood, 1995).

A term's upper bound (`ceiling`) is the highest weight in its posting list. Scoring the top postings of each
list gives a threshold (`floor`) that a search's k-th hit must reach. An item cannot be a hit if its terms'
upper bounds sum to less, so such non-essential terms generate no candidates and are only used for scoring.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from econlake.operators.ranking import top_n_per_group
from econlake.session import materialize

# Scores are rounded to six decimals, so an item whose bound falls short by less than that may tie and must be scored.
_TIE_MARGIN = 2e-6


def search(
    query_terms: DataFrame, weights: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each search's top `limit` items with `rank` and `score`, and which terms' postings were scanned (`walked`).

    `query_terms` has one row per `search` and `term`. `weights` is a materialized table with a positive `weight`
    per `term` and `item_id`. A score is the sum of weights rounded to six decimals; ties go to the lowest id.
    """
    top_postings = materialize(
        top_n_per_group(weights, ["term"], [desc("weight"), "item_id"], limit),
        "leaders",
    )
    initial_hits = _rank_candidates(
        query_terms.join(top_postings, "term").select("search", "item_id").distinct(),
        query_terms,
        weights,
        limit,
    )
    thresholds = initial_hits.filter(col("rank") == limit).select(
        "search", (col("score") - _TIE_MARGIN).alias("floor")
    )
    upper_bounds = top_postings.filter("rank = 1").select(
        "term", col("weight").alias("ceiling")
    )

    window = Window.partitionBy("search")
    is_essential = F.sum("ceiling").over(window.orderBy("ceiling", "term")) >= col(
        "floor"
    )
    non_essential_bound = F.sum(
        when(col("walked"), 0.0).otherwise(col("ceiling"))
    ).over(window)
    term_bounds = (
        query_terms.join(upper_bounds, "term")
        .join(thresholds, "search", "left")
        .fillna({"floor": 0.0})
    )
    plan = materialize(
        term_bounds.withColumn("walked", is_essential).withColumn(
            "floor", col("floor") - non_essential_bound
        ),
        "term-plan",
    )

    candidates = (
        plan.filter("walked")
        .join(weights, "term")
        .groupBy("search", "item_id")
        .agg((F.sum("weight") >= F.min("floor")).alias("in_reach"))
        .filter("in_reach")
    )
    return _rank_candidates(candidates, query_terms, weights, limit), plan.select(
        "search", "term", "walked"
    )


def _rank_candidates(
    candidates: DataFrame, query_terms: DataFrame, weights: DataFrame, limit: int
) -> DataFrame:
    matched_terms = candidates.join(query_terms, "search").join(
        weights, ["term", "item_id"]
    )
    scored = matched_terms.groupBy("search", "item_id").agg(
        F.round(F.sum("weight"), 6).alias("score")
    )
    return top_n_per_group(scored, ["search"], [desc("score"), "item_id"], limit)
