"""Fuzzy name matching in text that tolerates accents, spacing and typos without a cross join of spans and names.

This implements the partition filter of Li et al., "Pass-Join" (2011). A name with a maximum edit distance
of d is split into d + 1 segments. The edits cannot affect them all, so a matching span contains at least one
segment unchanged, close to its original position. Spans and names are therefore equi-joined on segments,
and the edit distance is computed only for the resulting candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    substring,
)

from econlake.functions.text import extract_unaccented_terms
from econlake.session import materialize

# A name is allowed one more edit for each of these length thresholds that it reaches.
FUZZY_LENGTH_THRESHOLDS = (5, 10)

_SPAN_KEY = ["query_id", "first_word", "last_word"]


def match_countries(questions: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each `country_code` mentioned in a question (`query_id`, normalized `words`), with its minimum `distance`.

    Names and word spans are compared with spaces removed. A span matches the closest names within their
    maximum edit distance, unless it is nested in a span of more words that matches a longer name:
    "Equatorial Guinea" does not match Guinea.
    """
    names = countries.select(
        "country_code",
        concat_ws("", extract_unaccented_terms("country_name")).alias("spelling"),
    )
    names = materialize(names, "spellings").filter(col("spelling") != "")
    max_span_length = (names.agg(F.max(F.length("spelling"))).first()[0] or 0) + len(
        FUZZY_LENGTH_THRESHOLDS
    )

    fuzzy_matches = fuzzy_join(
        _generate_spans(questions, max_span_length), names.select("spelling").distinct()
    )
    closest = fuzzy_matches.withColumn(
        "least", F.min("distance").over(Window.partitionBy(_SPAN_KEY))
    ).filter("distance = least")
    matches = materialize(
        closest.select(*_SPAN_KEY, "spelling", "distance").distinct(), "name-matches"
    )
    # Explode each span by word position, so the self-join compares only overlapping matches in long questions.
    covering_spans = matches.select(
        "query_id",
        explode(sequence("first_word", "last_word")).alias("first_word"),
        struct("first_word", "last_word", F.length("spelling").alias("length")).alias(
            "cover"
        ),
    )
    is_nested = expr(
        "last_word <= cover.last_word AND last_word - first_word < cover.last_word - cover.first_word"
    )
    nested = (
        matches.join(covering_spans, ["query_id", "first_word"])
        .filter(is_nested)
        .filter("length(spelling) < cover.length")
    )
    outermost = matches.join(nested, [*_SPAN_KEY, "spelling"], "left_anti")
    return (
        outermost.join(names, "spelling")
        .groupBy("query_id", "country_code")
        .agg(F.min("distance").alias("distance"))
    )


def fuzzy_join(spans: DataFrame, names: DataFrame) -> DataFrame:
    """Join each `span` to every `spelling` within its edit limit, adding their Levenshtein `distance` in code points.

    The result may contain duplicate pairs, one per shared segment.
    """
    distance = levenshtein("span", "spelling")
    return (
        candidates(spans, names)
        .withColumn("distance", distance)
        .filter(col("distance") <= _max_edit_distance())
    )


def candidates(spans: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each span with the spellings that share a segment at a valid position. There are no false negatives."""
    segments = _pieces(names)
    positions = segments.select("span_length", "start", "width").distinct()
    probes = spans.withColumn("span_length", F.length("span")).join(
        positions, "span_length"
    )
    probes = probes.withColumn("piece", substring("span", col("start") + 1, "width"))
    return probes.join(segments, [*positions.columns, "piece"]).select(
        *spans.columns, "spelling"
    )


def _max_edit_distance() -> Column:
    return sum(
        (F.length("spelling") >= threshold).cast("int")
        for threshold in FUZZY_LENGTH_THRESHOLDS
    )


def _pieces(names: DataFrame) -> DataFrame:
    """Split each spelling into segments (`piece`), with one row per possible `start` and `span_length` of a match.

    Some unchanged segment i has at most i edits before it and at most d - i after it, which bounds its shift.
    """
    length = F.length("spelling")
    max_edits = col("edits")
    segment_index = col("number")
    length_diff = col("growth")
    segment_start, segment_end = (
        floor(length * i / (max_edits + 1)).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    return (
        names.withColumn("edits", _max_edit_distance())
        .withColumn("growth", explode(sequence(-max_edits, max_edits)))
        .withColumn("number", explode(sequence(lit(0), max_edits)))
        .withColumn("shift", explode(sequence(-segment_index, segment_index)))
        .filter(F.abs(length_diff - col("shift")) <= max_edits - segment_index)
        .select(
            "spelling",
            (length + length_diff).alias("span_length"),
            (segment_start + col("shift")).alias("start"),
            (segment_end - segment_start).alias("width"),
            substring("spelling", segment_start + 1, segment_end - segment_start).alias(
                "piece"
            ),
        )
    )


def _generate_spans(questions: DataFrame, max_length: int) -> DataFrame:
    """Generate every word n-gram of at most `max_length` characters, as a `span` without spaces."""
    first_word = col("first_word")
    word_count = col("count")
    return (
        questions.select(
            "query_id", "words", posexplode("words").alias("first_word", "word")
        )
        .select(
            "query_id",
            first_word,
            F.slice("words", first_word + 1, max_length).alias("following"),
        )
        .withColumn("count", explode(sequence(lit(1), size("following"))))
        .withColumns(
            {
                "last_word": first_word + word_count - 1,
                "span": concat_ws("", F.slice("following", 1, word_count)),
            }
        )
        .filter(F.length("span") <= max_length)
        .select(*_SPAN_KEY, "span")
    )
