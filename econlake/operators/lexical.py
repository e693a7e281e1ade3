"""Batch text search over tables of queries, using equi-joins on an inverted index."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    rlike,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from econlake.functions.text import terms
from econlake.operators.joins import force_sort_merge_join, skew_join
from econlake.operators.ranking import top_n_per_group, with_row_number
from econlake.session import materialize, ensure_min_partitions

# N-gram widths in bytes. Each literal segment between a pattern's wildcards is looked up by the widest n-grams
# that fit it. Every text contains the zero-width n-gram, which handles patterns made up only of wildcards.
GRAM_WIDTHS = (0, 1, 3, 6, 12, 24)
# Narrower n-grams occur in nearly every text, so they are used only when a pattern has no wider one.
MIN_SELECTIVE_WIDTH = 3

# The first wave checks FIRST_WAVE candidates per requested hit; each later wave multiplies the depth by WAVE_GROWTH.
FIRST_WAVE = 4
WAVE_GROWTH = 16
# Few enough candidate pairs for a single task to check quickly.
SMALL_JOIN_MAX_PAIRS = 200_000

# Looks up the postings (item and `gram` pairs) for the requested n-grams in a stored index of the catalog.
PostingsLookup = Callable[[DataFrame], DataFrame]


def match_patterns(
    patterns: DataFrame,
    indicators: DataFrame,
    limit: int,
    holders: PostingsLookup | None = None,
) -> DataFrame:
    """Return the first `limit` indicators, by code, whose name or description contains each distinct `pattern`.

    Patterns are lowercase; '%' matches any sequence of characters and '_' matches exactly one. The
    output columns are `pattern`, `rank` and `indicator_code`.

    A text can match a pattern only if it contains all of the pattern's n-grams, so the candidates are
    the indicators containing its rarest n-gram. They are checked in code order, in waves of increasing
    size, until the pattern has `limit` hits. The result is exact, and a broad pattern costs only as much
    as its first hits, regardless of catalog size. If all candidates would fit in the first wave, they are
    checked in a single pass. Without the `holders` postings lookup, the catalog is first exploded into n-grams.
    """
    anchors, postings = _select_anchor_grams(patterns, indicators, holders)
    checked_depth = 0
    depth = FIRST_WAVE * limit
    wave_matches = []
    pair_count, anchor_count = anchors.agg(F.sum("candidates"), count("*")).first()
    if (pair_count or 0) <= min(anchor_count * depth, SMALL_JOIN_MAX_PAIRS):
        matches = _matching(anchors.join(postings, "gram"), indicators)
        return top_n_per_group(matches, ["pattern"], ["indicator_code"], limit)

    ranked_postings = top_n_per_group(
        postings, ["gram"], ["indicator_code"], depth
    ).withColumnRenamed("rank", "position")
    while True:
        # Including the position in the join key spreads a common n-gram's candidates across all tasks.
        positions = explode(
            sequence(lit(checked_depth + 1), least("candidates", lit(depth)))
        )
        wave = force_sort_merge_join(anchors.withColumn("position", positions)).join(
            ranked_postings, ["gram", "position"]
        )
        wave_matches.append(
            materialize(_matching(force_sort_merge_join(wave), indicators), "matches")
        )
        matches = reduce(DataFrame.union, wave_matches)
        completed_patterns = (
            matches.groupBy("pattern").count().filter(col("count") >= limit)
        )
        anchors = anchors.filter(col("candidates") > depth).join(
            completed_patterns, "pattern", "left_anti"
        )
        if anchors.isEmpty():
            return top_n_per_group(matches, ["pattern"], ["indicator_code"], limit)
        if not checked_depth:
            ranked_postings = with_row_number(
                postings.join(anchors, "gram", "left_semi"), "gram", "indicator_code"
            )
        checked_depth, depth = depth, depth * WAVE_GROWTH


def find_all_matches(patterns: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return every matching pair of a distinct `pattern` and an `indicator_code`, like `match_patterns` with no limit."""
    anchors, postings = _select_anchor_grams(patterns, indicators)
    ranked_postings = with_row_number(
        postings.join(anchors, "gram", "left_semi"), "gram", "indicator_code"
    )
    positions = explode(sequence(lit(1), "candidates"))
    pairs = force_sort_merge_join(anchors.withColumn("position", positions)).join(
        ranked_postings, ["gram", "position"]
    )
    return _matching(force_sort_merge_join(pairs), indicators)


def filter_by_substring(indicators: DataFrame, text: str) -> DataFrame:
    """Return the indicators that match `text`. For a single pattern, a full scan is cheapest."""
    pairs = _lowercase_text_columns(indicators).withColumn("pattern", lower(lit(text)))
    matches = _filter_matching_pairs(
        pairs.withColumn("regex", wildcard_to_regex("pattern"))
    )
    return indicators.join(matches, "indicator_code", "left_semi")


def rank_by_terms(searches: DataFrame, items: DataFrame, max_hits: int) -> DataFrame:
    """Rank the items whose `text` contains every term of `q` by term frequency, per search and `hit_type`.

    Searches with the same terms are evaluated once. Each is joined only to the items containing its
    rarest term, and its other terms are then looked up by item.
    """
    item_key = ["hit_type", "hit_id"]
    queries = searches.select(
        "query_id", "max_hits", sort_array(array_distinct(terms("q"))).alias("needed")
    )
    query_terms = (
        queries.select("needed").distinct().withColumn("term", explode("needed"))
    )
    occurrences = items.select(*item_key, explode(terms("text")).alias("term")).join(
        query_terms, "term", "left_semi"
    )
    postings = materialize(
        occurrences.groupBy(*item_key, "term").agg(count("*").alias("times")),
        "term-postings",
    )
    anchors = _select_rarest_part(query_terms, postings, "needed", "term").drop(
        "candidates"
    )
    scored = (
        postings.join(anchors, "term")
        .select(*item_key, "needed", explode("needed").alias("term"))
        .join(postings, [*item_key, "term"])
        .groupBy("needed", *item_key)
        .agg(count("*").alias("present"), F.sum("times").alias("score"))
        .filter(col("present") == size("needed"))
    )
    ranked = top_n_per_group(
        scored, ["needed", "hit_type"], [desc("score"), "hit_id"], max_hits
    ).join(queries, "needed")
    return ranked.filter(col("rank") <= col("max_hits")).select(
        "query_id", "hit_type", "rank", "hit_id", "score"
    )


def _select_anchor_grams(
    patterns: DataFrame, indicators: DataFrame, holders: PostingsLookup | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each `pattern` with its rarest `gram` and that n-gram's `candidates` count, plus the n-gram postings.

    Exploding into n-grams produces far more rows than Spark estimates. They are materialized so that
    it chooses between broadcast and shuffle joins based on their actual size.
    """
    query_grams = materialize(
        pattern_grams(patterns.select("pattern").distinct()), "pattern-grams"
    )
    if holders:
        raw_postings = holders(query_grams).withColumnRenamed(
            "item_id", "indicator_code"
        )
    else:
        texts = _lowercase_text_columns(indicators).select(
            "indicator_code", concat_ws("\n", "name", "description").alias("text")
        )
        distinct_grams = materialize(
            query_grams.select("gram").distinct(), "wanted-grams"
        )
        raw_postings = text_grams(ensure_min_partitions(texts)).join(
            distinct_grams, "gram", "left_semi"
        )
    postings = materialize(raw_postings.distinct(), "postings")
    pattern_texts = query_grams.filter(isnotnull("pattern")).drop("gram")
    anchors = (
        _select_rarest_part(query_grams, postings, "pattern_id", "gram")
        .join(pattern_texts, "pattern_id")
        .drop("pattern_id")
    )
    return (
        materialize(
            anchors.withColumn("regex", wildcard_to_regex("pattern")), "anchors"
        ),
        postings,
    )


def _select_rarest_part(
    wanted: DataFrame, postings: DataFrame, owner: str, part: str
) -> DataFrame:
    """Select each `owner`'s `part` with the fewest postings (`candidates`). Drop the owner if any part has none."""
    posting_counts = skew_join(
        wanted,
        postings.groupBy(part).agg(count("*").alias("candidates")),
        [part],
        "left",
    )
    rarest = posting_counts.groupBy(owner).agg(
        F.min(struct("candidates", part)).alias("rarest")
    )
    return rarest.select(owner, "rarest.*").filter(isnotnull("candidates"))


def _matching(candidates: DataFrame, indicators: DataFrame) -> DataFrame:
    return _filter_matching_pairs(
        candidates.join(_lowercase_text_columns(indicators), "indicator_code")
    )


def _filter_matching_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(
        contains_pattern("name") | contains_pattern("description")
    ).select("pattern", "indicator_code")


def _lowercase_text_columns(indicators: DataFrame) -> DataFrame:
    return indicators.select(
        "indicator_code",
        lower("indicator_name").alias("name"),
        lower("description").alias("description"),
    )


def _gram_hash() -> Column:
    """Hash the slice of `bytes` given by `start` and `width`. A collision only adds an extra candidate."""
    return xxhash64(substring("bytes", "start", "width")).alias("gram")


def pattern_grams(
    patterns: DataFrame, widths: Sequence[int] = GRAM_WIDTHS
) -> DataFrame:
    """Return the n-grams that cover each pattern's literal segments.

    Only one row per pattern includes the pattern text, so a long pattern is not repeated for each n-gram.
    """
    lengths = transform("literals", octet_length)
    width = col("width")
    last_start = length("bytes") - col("width") + 1
    starts = array_union(
        sequence(lit(1), last_start, greatest(width, lit(1))), array(last_start)
    )
    is_pattern_row = (col("place") == col("longest_place")) & (col("start") == 1)
    max_width = greatest(length("bytes"), least("longest", lit(MIN_SELECTIVE_WIDTH)))
    # Try the widest first. Plain conditionals support code generation, whereas an array filter would be interpreted.
    best_width = coalesce(
        *(
            when(max_width >= gram_width, gram_width)
            for gram_width in sorted(widths, reverse=True)
        )
    )
    return (
        patterns.withColumns(
            {
                "pattern_id": unhex(sha2("pattern", 256)),
                "literals": split("pattern", "[%_]+"),
            }
        )
        .withColumn("longest", array_max(lengths))
        .withColumn("longest_place", array_position(lengths, col("longest")) - 1)
        .select(
            "*",
            posexplode(col("literals").cast("array<binary>")).alias("place", "bytes"),
        )
        .withColumn("width", best_width)
        .filter(last_start >= 1)
        .withColumn("start", explode(starts))
        .select(
            "pattern_id",
            when(is_pattern_row, col("pattern")).alias("pattern"),
            _gram_hash(),
        )
    )


def text_grams(texts: DataFrame, widths: Sequence[int] = GRAM_WIDTHS) -> DataFrame:
    """Explode each row's `text` into one row per `gram`, keeping the other columns."""
    last_start = when(col("width") == 0, 1).otherwise(
        length("bytes") - col("width") + 1
    )
    return (
        texts.withColumn("bytes", col("text").cast("binary"))
        .withColumn("width", explode(lit(list(widths))))
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(*texts.drop("text").columns, _gram_hash())
    )


def wildcard_to_regex(pattern_col: str) -> Column:
    """Convert a wildcard pattern to a regular expression, or null if it has no wildcards.

    Each segment between two '%' is an atomic group that matches its first occurrence, whereas LIKE
    would backtrack through every combination of occurrences.
    """
    escaped = regexp_replace(pattern_col, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    segments = regexp_replace(replace(escaped, lit("_"), lit(".")), "%+", ")(?>.*?")
    return when(
        col(pattern_col).rlike("[%_]"), concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))
    )


def contains_pattern(text: str) -> Column:
    """Check whether a text contains the row's `pattern`. Substring checks run first, as `regex` is compiled per row."""
    pattern = replace("pattern", lit("_"), lit("%"))
    segments = [
        substring_index(substring_index(pattern, "%", index), "%", -1)
        for index in (1, 2, -1)
    ]
    has_first, has_second, has_last = (contains(text, segment) for segment in segments)
    matches_regex = has_first & has_second & has_last & rlike(text, "regex")
    return when(isnull("regex"), contains(text, "pattern")).otherwise(matches_regex)
