"""Join helpers for nullable and skewed keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from econlake.session import collect_if_small, materialize

# 16 MB on disk, and about 130 MB as a hash table.
MAX_BROADCAST_HASHES = 2_000_000


class KeyFilter(NamedTuple):
    """Splits a large table, without a shuffle, into rows that may match a set of keys and rows that cannot.

    Only the keys' `hashes` are broadcast, and nulls compare equal. Without hashes, `near` returns
    every row, so it must be followed by an exact join.
    """

    key: Sequence[str]
    hashes: DataFrame | None = None

    @classmethod
    def of(
        cls, keys_df: DataFrame, key: Sequence[str], limit: int = MAX_BROADCAST_HASHES
    ) -> "KeyFilter":
        """Build a filter for the keys in `keys_df`, whose column types must match those of the filtered table."""
        return cls._if_few(keys_df.select(xxhash64(*key)).distinct(), key, limit)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Sequence[str], limit: int = MAX_BROADCAST_HASHES
    ) -> "KeyFilter":
        """Build a filter for the duplicate keys in `df`."""
        return cls._if_few(
            df.groupBy(xxhash64(*key)).count().filter("count > 1").drop("count"),
            key,
            limit,
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key. Other keys may pass as false positives, each with all of its rows."""
        return df if self.hashes is None else self._joined(df, "left_semi")

    def far(self, df: DataFrame) -> DataFrame:
        """Return the rows that `near` excludes."""
        return df.limit(0) if self.hashes is None else self._joined(df, "left_anti")

    @classmethod
    def _if_few(cls, hashes: DataFrame, key: Sequence[str], limit: int) -> "KeyFilter":
        hashes = materialize(hashes.toDF("_wanted_hash"), "key-hashes")
        return cls(key, hashes if hashes.count() <= limit else None)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.hashes), xxhash64(*self.key) == col("_wanted_hash"), how
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which nulls in the join key compare equal."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def skew_join(
    skewed_df: DataFrame, grouped_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with hot keys to one that has just been grouped by the same key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    but Spark would run this join in the aggregation's stage. Adding the key's hash to the join key
    forces a separate shuffle of `grouped_df`. This costs nothing when `grouped_df` is broadcast.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*key)) for side in (skewed_df, grouped_df)
    )
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Make the next join of `df` a sort-merge join, which spills to disk instead of running out of memory.

    Spark estimates the size of exploded rows and arrays from their source files, and would collect
    them on the driver for a broadcast even when they are thousands of times larger.
    """
    return df.hint("merge")


def prefilter_by_values(
    df: DataFrame, values_df: DataFrame, column: str, limit: int = 1_000
) -> DataFrame:
    """Before an inner or semi join, filter `df` to the distinct `column` values in `values_df`, if at most `limit`.

    Spark pushes this predicate down to the scan, whereas a join would only run after deduplication.
    """
    distinct_values = collect_if_small(values_df.select(column).distinct(), limit)
    return (
        df
        if distinct_values is None
        else df.filter(col(column).isin(distinct_values[column].to_pylist()))
    )


def find_hot_keys(df: DataFrame, key: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with roughly `threshold` rows or more, based on a sample with about 100 rows per such key.

    Use this only to choose a processing strategy, never for results: keys near the threshold may be misclassified.
    """
    fraction = min(1.0, 100 / threshold)
    counts = df.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    return counts.filter(col("count") >= threshold * fraction).drop("count")
