"""Column expressions for text processing."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    trim,
    upper,
    when,
)

from econlake import schemas
from econlake.functions.batches import batch_udf

# Unicode whitespace and the separators U+001C to U+001F: the characters that Python's str.strip removes.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Boolean literals used in catalog files.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace, unlike `trim`, which only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Returns false for null."""
    return coalesce(rlike(text, lit(f"[^{WHITESPACE}]")), lit(False))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty text with `default`."""
    return coalesce(nullif(text, lit("")), lit(default))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a country or indicator code."""
    return upper(trim(code))


def parse_boolean(text: Column | str) -> Column:
    """Parse text as a boolean, ignoring case and surrounding spaces. Returns null for unrecognized values."""
    normalized = lower(trim(text))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def extract_matching_words(text: Column | str, pattern: str) -> Column:
    """Extract the distinct words that fully match `pattern`, in order of first occurrence."""
    # Consume non-matching words whole, because Java's lookbehind sees only half of a surrogate pair (above U+FFFF).
    word_pattern = f"({pattern})(?!{WORD_CHARACTER})|{WORD_CHARACTER}+"
    return array_remove(
        array_distinct(regexp_extract_all(null_to_empty(text), lit(word_pattern), 1)),
        "",
    )


def terms(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of letters and decimal digits, keeping duplicates."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{Nd}]+"), 0)


def extract_unaccented_terms(text: Column | str) -> Column:
    """Tokenize like `terms`, after removing accents and other combining marks."""
    return terms(
        regexp_replace(_normalize_nfd(lower(null_to_empty(text))), r"\p{M}+", "")
    )


@batch_udf(schemas.STRING)
def shortest_decimal(values: pa.Array) -> pa.Array:
    """Format each double as its shortest round-trip decimal string, and null as 'None'.

    Java 17 formats some doubles above 1e16 with extra or inexact digits (2e23 as
    1.9999999999999998E23), so no built-in expression produces this output.
    """
    return pa.array(map(repr, values.to_pylist()), pa.string())


@batch_udf(schemas.STRING)
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    """Apply Unicode canonical decomposition (NFD), for which Spark has no built-in function."""
    return pa.array(
        [unicodedata.normalize("NFD", text) for text in texts.to_pylist()], pa.string()
    )
