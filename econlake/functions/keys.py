"""Identifiers derived from natural keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, md5


def surrogate_key(natural_key: str) -> Column:
    """Return the MD5 hex digest of a column cast to string. It is deterministic, so keys are stable across rebuilds."""
    return md5(col(natural_key).cast("string"))


def chunk_id(doc_id: Column | str, chunk_index: Column | str) -> Column:
    """Format a chunk id as `<doc_id>_<chunk_index>`, zero-padding the index to at least four digits."""
    return format_string("%s_%04d", doc_id, chunk_index)


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a signed 64-bit hash to the range [0, 1]."""
    return hash_value / 2.0**64 + 0.5
