"""Find short benchmark items inside long documents using size-partitioned MinHash containment search.

As in Zhu et al., "LSH Ensemble" (2016), the indexed sets are partitioned by size, and each
partition is tuned to its upper bound. The bottom-k MinHash sketches are filtered with membership
tests (Koslicki and Zabeti, "Improving MinHash via the containment index", 2019), because the
Jaccard similarity of a sentence and a book is too low for LSH banding to detect.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from econlake.llm.frames import broadcast_if_small, pack_rows, sparse_join, unpack_rows
from econlake.llm.text import digest, let, phrase, split_words, map_sliding_windows
from econlake.operators.joins import skew_join
from econlake.session import materialize

# Unicode blocks of scripts written without spaces: Thai, Lao, Tibetan and Myanmar; Khmer; kana; and Han characters.
UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
# A term is a run of letters, marks and numbers, or a single character of an unspaced script, so matching ignores
# punctuation and spacing. The first range is a fast path that lets most characters skip the check against those blocks.
TERM_PATTERN = (
    r"[\p{L}\p{M}\p{N}&&[\x00-\x{DFF}[^"
    + UNSPACED_SCRIPT_RANGES
    + r"]]]+|[\p{L}\p{M}\p{N}]"
)

# Sketch length beyond the number of allowed misses, so that a single common phrase does not produce a candidate.
EXTRA_MIN_HASHES = 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Match each document (`doc_id`, `text`) to the items (`item_id`, `text`) it contains at least `min_percent` of.

    Returns `doc_id`, `item_id`, `item_shingles`, `shared_shingles`, their ratio `containment`, and
    the sketch's `estimate` of that ratio. Texts are lowercased and compared in full, by their distinct
    shingles of `shingle_words` terms. The search has no false negatives, and every match is verified
    on the shingle text.

    An item with fewer terms is a single shingle, and documents are also shingled at that width, so an
    item of one common word matches every document containing it. Null and empty texts match nothing,
    and an empty input returns no rows. IDs may be null; rows are deduplicated by ID and text. No
    other input column is read or returned.
    """
    return _match_benchmark_items(docs, benchmark, shingle_words, min_percent).drop(
        "document"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop the rows matched by `find_contamination`, preserving the input columns and duplicates of clean rows."""
    contaminated = materialize(
        _match_benchmark_items(docs, benchmark, shingle_words, min_percent)
        .select("document")
        .distinct(),
        "leaks",
    )
    keyed_docs = pack_rows(docs, document=digest("doc_id", "text"))
    return unpack_rows(
        keyed_docs.join(broadcast_if_small(contaminated), "document", "left_anti")
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent from 1 to 100"
        )
    keyed_docs = docs.select(
        "doc_id", "text", digest("doc_id", "text").alias("document")
    )
    items = _prepare_benchmark_items(benchmark, shingle_words, min_percent)
    widths = sorted(
        width
        for (width,) in items.filter("width > 0").select("width").distinct().collect()
    ) or [1]
    candidates = materialize(
        _find_candidate_pairs(keyed_docs, _build_sketches(items, min_percent), widths),
        "leak-candidates",
    )

    candidate_docs = keyed_docs.join(
        broadcast_if_small(candidates.select("document")), "document", "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "document", "doc_id", explode(_distinct_shingles(*widths)).alias("shingle")
    )
    doc_shingles = sparse_join(
        doc_shingles,
        items.select(explode("shingles").alias("shingle")),
        "shingle",
        "left_semi",
    ).distinct()
    # Look up only each candidate's own item shingles, so a phrase shared by many items does not fan out the join.
    candidate_shingles = candidates.join(items, "item").withColumn(
        "shingle", explode("shingles")
    )
    group_cols = [
        "document",
        "doc_id",
        "item",
        "item_id",
        "item_shingles",
        "needed",
        "estimate",
    ]
    overlaps = (
        candidate_shingles.join(doc_shingles, ["document", "shingle"])
        .groupBy(group_cols)
        .count()
    )
    return overlaps.filter(col("count") >= col("needed")).select(
        *("document", "doc_id", "item_id", "item_shingles"),
        col("count").alias("shared_shingles"),
        (col("count") / col("item_shingles")).alias("containment"),
        "estimate",
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Deduplicate items and add a surrogate key, `shingles`, their `hashes`, and the count `needed` for a match."""
    shingle_cols = {
        "shingles": _distinct_shingles(shingle_words),
        "hashes": array_distinct(_shingle_hashes(shingle_words)),
    }
    shingle_cols["width"] = least(F.size(_tokenize_text()), lit(shingle_words))
    size = F.size("shingles").cast("long")
    metadata_cols = {
        "item_shingles": size,
        "needed": _min_shared_shingles(size, min_percent),
        "item": monotonically_increasing_id(),
    }
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumns(shingle_cols)
        .withColumns(metadata_cols)
    )
    return materialize(items.drop("text"), "benchmark-items")


def _build_sketches(items: DataFrame, min_percent: int) -> DataFrame:
    """Partition items by size, rounded up to a power of two, and keep as many `minima` as each partition requires.

    A document can miss only a limited number of shingles of the partition's largest item and still
    match it, so a sketch with more minima than that is guaranteed a hit. Shingles shared by several
    items, such as a common prefix, would pair a document with all of them. They therefore rank after
    an item's unique shingles, and enter its sketch only if a matching document could miss every
    unique one.
    """
    size = col("item_shingles")
    upper_bound = col("partition")
    item_hashes = items.select(
        "item", "item_shingles", "needed", explode("hashes").alias("minimum")
    )
    with_counts = skew_join(
        item_hashes, item_hashes.groupBy("minimum").count(), ["minimum"]
    )
    ranked = with_counts.groupBy("item", "item_shingles", "needed").agg(
        sort_array(collect_list(struct("count", "minimum")))["minimum"].alias("minima"),
        count_if(col("count") == 1).alias("own_shingles"),
    )
    partitioned = ranked.withColumn(
        "partition", F.pow(lit(2), ceil(log2(size))).cast("long")
    )
    max_sketch_length = (
        upper_bound - _min_shared_shingles(upper_bound, min_percent) + EXTRA_MIN_HASHES
    )
    sketch_length = least(
        max_sketch_length, greatest("own_shingles", size - col("needed") + 1)
    ).cast("int")
    return materialize(
        partitioned.withColumn("minima", F.slice("minima", 1, sketch_length)),
        "benchmark-sketches",
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the (`document`, `item`) pairs that share enough minima, with the matched fraction as `estimate`.

    A document probes only the partitions whose items it is long enough to contain, and only with
    hashes low enough to be among their minima.
    """
    # Safe to collect: partition bounds are powers of two, so there are at most 32.
    partition_stats = (
        sketches.groupBy("partition")
        .agg(F.min("needed"), F.max(array_max("minima")))
        .collect()
    )
    may_match = lit(False)
    for _, min_needed, max_hash in partition_stats:
        may_match |= (col("length") >= min_needed) & (col("minimum") <= max_hash)

    doc_hashes = docs.select("document", _shingle_hashes(*widths).alias("hashes"))
    # Use explode_outer so that Spark does not hash every text again to check for an empty array.
    probes = doc_hashes.withColumn("length", F.size("hashes")).withColumn(
        "minimum", explode_outer("hashes")
    )
    index = sketches.select(
        "item",
        F.size("minima").alias("sketched"),
        (col("item_shingles") - col("needed")).alias("may_lack"),
        explode("minima").alias("minimum"),
    )
    matches = sparse_join(
        probes.filter(may_match).select("document", "minimum"), index, "minimum"
    )
    match_counts = (
        matches.distinct().groupBy("document", "item", "sketched", "may_lack").count()
    )
    candidates = match_counts.filter(col("sketched") - col("count") <= col("may_lack"))
    return candidates.select(
        "document", "item", (col("count") / col("sketched")).alias("estimate")
    )


def _min_shared_shingles(size: Column, min_percent: int) -> Column:
    return ceil(size * min_percent / 100)


def _distinct_shingles(*widths: int) -> Column:
    return array_distinct(_map_term_windows(widths, phrase))


def _shingle_hashes(*widths: int) -> Column:
    return _map_term_windows(widths, xxhash64)


def _map_term_windows(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    return let(
        _tokenize_text(),
        lambda terms: concat(
            *(map_sliding_windows(terms, width, combine) for width in widths)
        ),
    )


def _tokenize_text() -> Column:
    return split_words(lower("text"), TERM_PATTERN)
