"""Parquet tables with atomic writes.

Plain Parquet has no MERGE, and overwriting a directory deletes it before the new rows are durable.
Each write therefore goes to a new directory, `commit=<n>`, and becomes visible only once its marker
exists in `_commits`. An interrupted write leaves the table unchanged, readers never see a partial
write, and no file is ever modified or deleted. A table supports only one writer at a time.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from econlake.operators.joins import KeyFilter, prefilter_by_values, null_safe_join
from econlake.session import create_empty_df, run_concurrently
from econlake.sources import files

COMMIT_COLUMN = "commit"
_REPLACE = "replace"
_APPEND = "append"
_COMPACTION_PREFIX = "fold-after-"
_MAX_LOOKUP_FILES = 20_000
MAX_APPENDS = 8
# Below this size, shuffling the whole base is faster than prefiltering it for changed rows.
LARGE_TABLE_BYTES = 8 << 20
# Rows that share a key prefix of this length, such as the years of one series, usually change together.
_LEADING_COLUMNS = 2


class Snapshot(NamedTuple):
    """The table's active commits: the base (its last full write), if any, and the appends since."""

    base: list[str]
    appends: list[str]


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports atomic replace and append.

    With a `key` and a `merge` function, an append is a merge-on-read upsert: only changed rows are
    written, and reads pass all versions of the changed keys, with their `commit` numbers, to `merge`,
    which reduces them to the current rows. Without a `schema`, the table keeps the columns written.
    Files are sorted by `sort_by`, so filters on those columns skip most of each file. A table can be
    seeded from an `origin` DataFrame, which is read in place until the table is first replaced.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    origin: DataFrame | None = None

    def exists(self) -> bool:
        """Return whether the table has an origin or at least one commit."""
        return self.origin is not None or self.version() > 0

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return int(next(self._markers(), "0").partition(".")[0])

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(self._markers(f"*.{label}"))

    def replace(self, rows: DataFrame, label: str | None = None) -> bool:
        """Overwrite the table with `rows`. If `label` is already committed, do nothing and return False."""
        return self._write(rows, _REPLACE, label)

    def append(self, rows: DataFrame, label: str | None = None) -> bool:
        """Append or upsert `rows`. If `label` is already committed, do nothing and return False."""
        return self._write(rows, _APPEND, label)

    def read(self) -> DataFrame:
        """Return the current rows as a snapshot that later writes do not affect."""
        snapshot = self._live()
        if not (self.merge and snapshot.appends):
            return self._declared(self._versions(snapshot))
        changes_df = self._scan(snapshot.appends)
        if not snapshot.base and self.origin is None:
            return self._declared(self.merge(changes_df))
        base_df = self._versions(snapshot._replace(appends=[]))
        changed_keys = changes_df.select(*self.key).distinct()
        key_prefix = self.key[:_LEADING_COLUMNS]
        types_match = (
            base_df.select(*key_prefix).dtypes == changes_df.select(*key_prefix).dtypes
        )
        key_filter = (
            KeyFilter.of(changes_df, key_prefix)
            if types_match and self._is_large(base_df)
            else KeyFilter(key_prefix)
        )
        candidates_df = key_filter.near(base_df)
        merged_df = self.merge(
            null_safe_join(
                candidates_df, changed_keys, self.key, "left_semi"
            ).unionByName(changes_df)
        )
        unchanged_df = null_safe_join(
            candidates_df, changed_keys, self.key, "left_anti"
        ).unionByName(key_filter.far(base_df))
        return self._declared(unchanged_df).unionByName(self._declared(merged_df))

    def read_last_write(self) -> DataFrame:
        """Return the rows of the latest commit without merging them with earlier commits."""
        snapshot = self._live()
        return self._declared(self._scan((snapshot.base + snapshot.appends)[-1:]))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match the given keys.

        Files outside the requested key range are skipped. If only a few of the remaining files
        contain the keys, only the key columns are read from the others.
        """
        snapshot = self._live()
        if self.origin is not None or not (snapshot.base or snapshot.appends):
            return null_safe_join(self.read(), keys, keys.columns, "left_semi")
        leading_col = col(keys.columns[0])
        min_key, max_key = keys.agg(F.min(leading_col), F.max(leading_col)).first()
        versions_df = self._versions(snapshot).filter(
            leading_col.between(min_key, max_key) | leading_col.isNull()
        )
        versions_df = versions_df.withColumn("file", col("_metadata.file_name"))
        matched_df = null_safe_join(versions_df, keys, keys.columns, "left_semi")
        pruned_df = prefilter_by_values(
            versions_df, matched_df, "file", _MAX_LOOKUP_FILES
        ).drop("file")
        rows = null_safe_join(pruned_df, keys, keys.columns, "left_semi")
        return self._declared(self.merge(rows) if self.merge else rows)

    def compact(self) -> None:
        """Run a full compaction: merge all appends into a new base so that reads are a plain scan again."""
        if self._live().appends:
            self.replace(self._laid_out(self.read()))

    def fold(self) -> None:
        """Run a minor compaction: merge the newest appends to stay under MAX_APPENDS. Much cheaper than `compact`.

        Size-tiered: an append is included once the later ones add up to its size, so old rows are rarely rewritten.
        """
        appends = self._live().appends
        if len(appends) < MAX_APPENDS:
            return
        sizes = [
            files.size(self.spark, self._folder(commit_id)) for commit_id in appends
        ]
        start = next(
            (i for i in range(MAX_APPENDS - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            MAX_APPENDS - 2,
        )
        rows = self._scan(appends[start:])
        preceding_commit = appends[start - 1] if start else "0"
        self._write(
            self._laid_out(self.merge(rows) if self.merge else rows),
            _COMPACTION_PREFIX + preceding_commit,
            None,
        )

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot. A retention policy can safely expire all older ones."""
        snapshot = self._live()
        return [
            self._folder(commit_id) for commit_id in snapshot.base + snapshot.appends
        ]

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> bool:
        if label is not None:
            if not re.fullmatch(r"[\w-]+", label):
                raise ValueError(
                    f"a label may hold only letters, digits, '_' and '-': {label!r}"
                )
            if self.has(label):
                return False
        commit_id = self._write_folder(rows)
        files.create_marker(
            self.spark, f"{self.path}/_commits/{commit_id}.{kind}.{label or commit_id}"
        )
        return True

    def _write_folder(self, rows: DataFrame) -> str:
        latest_dir = next(
            files.list_names_descending(self.spark, self._folder("*")),
            f"{COMMIT_COLUMN}=0",
        )
        commit_id = f"{int(latest_dir.partition('=')[2]) + 1:09d}"
        rows = self._declared(rows)
        rows = rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
        rows.write.partitionBy(list(self.partition_by)).parquet(self._folder(commit_id))
        return commit_id

    def _markers(self, pattern: str = "*") -> Iterator[str]:
        return files.list_names_descending(
            self.spark, f"{self.path}/_commits/{pattern}"
        )

    def _live(self) -> Snapshot:
        appends: list[str] = []
        compacted_after = math.inf
        for marker in self._markers():
            commit_id, kind, _ = marker.split(".")
            if kind == _REPLACE:
                return Snapshot([commit_id], appends)
            if int(commit_id) <= compacted_after:
                appends.insert(0, commit_id)
                compacted_after = (
                    int(kind.removeprefix(_COMPACTION_PREFIX))
                    if kind.startswith(_COMPACTION_PREFIX)
                    else compacted_after
                )
        return Snapshot([], appends)

    def _versions(self, snapshot: Snapshot) -> DataFrame:
        stored_df = self._scan(snapshot.base + snapshot.appends)
        if snapshot.base or self.origin is None:
            return stored_df
        return stored_df.unionByName(
            self._declared(self.origin).withColumn(COMMIT_COLUMN, lit(0))
        )

    def _is_large(self, df: DataFrame) -> bool:
        sizes = (files.size(self.spark, unquote(path)) for path in df.inputFiles())
        return any(total > LARGE_TABLE_BYTES for total in accumulate(sizes))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Range-partition a sorted table so that file ranges do not overlap; otherwise rebalance."""
        return (
            rows.repartitionByRange(*self.sort_by)
            if self.sort_by
            else rows.hint("rebalance", *self.partition_by)
        )

    def _folder(self, commit_id: str) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit_id}"

    def _scan(self, commit_ids: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            read_schema = StructType(
                [*self.schema, StructField(COMMIT_COLUMN, IntegerType())]
            )
            if not commit_ids:
                return create_empty_df(self.spark, read_schema)
            reader = reader.schema(read_schema)
        elif not commit_ids:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return reader.parquet(*map(self._folder, commit_ids))

    def _declared(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(self.schema.names) if self.schema else rows.drop(COMMIT_COLUMN)
        )


def write_concurrently(
    outputs: Sequence[tuple[Table, DataFrame]],
    append: bool = False,
    label: str | None = None,
) -> None:
    """Replace or append to several tables concurrently. Each write commits or fails independently."""
    writes = [
        partial(table.append if append else table.replace, rows, label)
        for table, rows in outputs
    ]
    run_concurrently(outputs[0][0].spark, *writes)


def last_written(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep all rows from each key's latest commit and drop the rest (a last-write-wins `merge` function)."""
    latest_commits = versions.groupBy(*key).agg(
        F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN)
    )
    return null_safe_join(versions, latest_commits, [*key, COMMIT_COLUMN], "left_semi")
