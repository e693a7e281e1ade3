"""Text column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from econlake.functions.text import null_to_empty

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark inlines named columns during predicate pushdown. Inside a lambda, an inlined column
    would be re-evaluated for every element, which is quadratic in the text length.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def phrase(*words: Column) -> Column:
    """Join the words with single spaces."""
    return concat_ws(" ", *words)


def map_sliding_windows(
    words: Column, width: int, combine: Callable[..., Column] = phrase
) -> Column:
    """Apply `combine` to every sliding window of `width` words. A shorter array gives one window, and an empty one gives none."""

    def map_windows(bound_words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(bound_words) - width, lit(0)))
        combined = transform(
            starts,
            lambda start: combine(*(get(bound_words, start + k) for k in range(width))),
        )
        return when(size(bound_words) > 0, combined).otherwise(array())

    return let(words, map_windows)


def digest(*columns: str) -> Column:
    """Return a binary hash of the columns for use as a join or grouping key. Null is treated as an empty string."""
    return concat(
        *(
            unhex(sha2(null_to_empty(col(name).cast("string")), 256)).substr(1, 16)
            for name in columns
        )
    )
