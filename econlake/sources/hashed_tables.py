"""Hash-partitioned tables, where deleting by partition key rewrites only the affected partitions."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from econlake.operators.joins import KeyFilter
from econlake.sources import files
from econlake.sources.tables import COMMIT_COLUMN, Snapshot, Table

PARTITION_COLUMN = "part"


@dataclass(frozen=True, kw_only=True)
class HashPartitionedTable(Table):
    """A table hash-partitioned on `owner()`, its partition key. Each write has one directory per non-empty partition.

    All versions of a row must have the same partition key. The first write fixes the partition count, `parts`.
    If `only` is set, reads are pruned to those partitions and open no files from the others.
    """

    owner: Callable[[], Column]
    parts: int
    only: tuple[int, ...] | None = None

    def around(self, partition_keys_df: DataFrame) -> DataFrame:
        """Read all current rows of the partitions that the keys in the single-column `partition_keys_df` hash to."""
        return replace(
            self, only=self._parts_of(partition_keys_df, partition_keys_df[0])
        ).read()

    def remove(self, keys_df: DataFrame) -> tuple[int, ...]:
        """Delete the rows that match `keys_df` on all of its columns, and return the rewritten partition IDs.

        The columns must determine a row's partition key. Only partitions with matching rows are
        rewritten, in one atomic commit. All other files remain in use unchanged.
        """
        candidates_df = replace(self, only=self._parts_of(keys_df, self.owner())).read()
        affected_partitions = self._parts_of(
            candidates_df.join(keys_df, keys_df.columns, "left_semi"), self.owner()
        )
        if affected_partitions:
            df = replace(self, only=affected_partitions).read()
            typed_keys_df = keys_df.to(df.select(keys_df.columns).schema.toNullable())
            key_filter = (
                KeyFilter.of(typed_keys_df, keys_df.columns)
                if self._is_large(df)
                else KeyFilter(keys_df.columns)
            )
            retained_df = (
                key_filter.near(df)
                .join(keys_df, keys_df.columns, "left_anti")
                .unionByName(key_filter.far(df))
            )
            commit_id = self._write_folder(retained_df)
            # A partition that is now empty still needs a directory to supersede its earlier versions.
            for partition in affected_partitions:
                files.create_directory(
                    self.spark,
                    f"{self._folder(commit_id)}/{PARTITION_COLUMN}={partition}",
                )
            files.create_marker(self.spark, f"{self.path}/_rewrites/{commit_id}")
        return affected_partitions

    def superseded(self) -> list[str]:
        """List the partition directories in `folders()` superseded by a delete. Expire them to purge deleted rows."""
        rewrite_commits = self._rewritten()
        snapshot = self._live()
        return [
            f"{self._folder(commit_id)}/{PARTITION_COLUMN}={partition}"
            for commit_id in snapshot.base + snapshot.appends
            for partition in self._parts_in(commit_id)
            if commit_id < rewrite_commits.get(partition, "")
        ]

    def _write_folder(self, df: DataFrame) -> str:
        num_partitions = self._stored_parts()
        if not files.exists(self.spark, f"{self.path}/_parts/{num_partitions}"):
            files.create_marker(self.spark, f"{self.path}/_parts/{num_partitions}")
        partitioned_df = df.withColumn(PARTITION_COLUMN, self._part(self.owner()))
        # Rebalancing keeps the file count per partition low while still splitting skewed partitions.
        return self._in_folders()._write_folder(
            partitioned_df.hint("rebalance", PARTITION_COLUMN)
            if num_partitions > 1
            else partitioned_df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df if self._stored_parts() > 1 else super()._laid_out(df)

    def _live(self) -> Snapshot:
        snapshot = super()._live()
        return snapshot._replace(
            base=snapshot.base + sorted(set(self._rewritten().values()))
        )

    def _versions(self, snapshot: Snapshot) -> DataFrame:
        if self.origin is None or super()._live().base:
            return self._scan(snapshot.base + snapshot.appends)
        origin_df = self._declared(self.origin).withColumns(
            {COMMIT_COLUMN: lit(0), PARTITION_COLUMN: self._part(self.owner())}
        )
        return self._scan(snapshot.base + snapshot.appends).unionByName(
            self._shown(origin_df)
        )

    def _scan(self, commit_ids: list[str]) -> DataFrame:
        return self._shown(self._in_folders()._scan(commit_ids))

    def _shown(self, df: DataFrame) -> DataFrame:
        """Filter on partition columns only, so that Spark prunes superseded and unselected partitions."""
        if rewrite_commits := self._rewritten():
            min_commits = lit(
                [
                    int(rewrite_commits.get(partition, 0))
                    for partition in range(self._stored_parts())
                ]
            )
            df = df.filter(
                col(COMMIT_COLUMN) >= get(min_commits, col(PARTITION_COLUMN))
            )
        return (
            df
            if self.only is None
            else df.filter(col(PARTITION_COLUMN).isin(list(self.only)))
        ).drop(PARTITION_COLUMN)

    def _rewritten(self) -> dict[int, str]:
        """Map each partition rewritten since the last full write to the latest commit that rewrote it."""
        base_commit = max(super()._live().base, default="")
        commit_ids = [
            name
            for name in files.list_names_descending(
                self.spark, f"{self.path}/_rewrites/*"
            )
            if name > base_commit
        ]
        return {
            partition: commit_id
            for commit_id in reversed(commit_ids)
            for partition in self._parts_in(commit_id)
        }

    def _parts_in(self, commit_id: str) -> list[int]:
        names = files.list_names_descending(
            self.spark, f"{self._folder(commit_id)}/{PARTITION_COLUMN}=*"
        )
        return [int(name.partition("=")[2]) for name in names]

    def _parts_of(self, df: DataFrame, partition_key: Column) -> tuple[int, ...]:
        return tuple(
            sorted(
                partition
                for (partition,) in df.select(self._part(partition_key))
                .distinct()
                .collect()
            )
        )

    def _part(self, partition_key: Column) -> Column:
        return pmod(xxhash64(partition_key), lit(self._stored_parts())).cast("int")

    def _stored_parts(self) -> int:
        return int(
            next(
                files.list_names_descending(self.spark, f"{self.path}/_parts/*"),
                self.parts,
            )
        )

    def _in_folders(self) -> Table:
        schema = StructType(
            [*self.schema, StructField(PARTITION_COLUMN, IntegerType())]
        )
        return Table(
            self.spark,
            self.path,
            schema,
            partition_by=(PARTITION_COLUMN,),
            sort_by=(PARTITION_COLUMN, *self.sort_by),
        )
