"""Bucketed tables that Spark can join, group and rank by key without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from econlake.sources import files
from econlake.sources.builds import VersionedDirectory


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table hashed into `buckets` buckets on the `key` column, sorted by `key` and `sort_by`.

    Filters on the key benefit from bucket pruning. Spark reads bucketing metadata only from its
    catalog, so each version is registered there as an external table by the first session that
    reads it. No metastore is required.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    buckets: int
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether a write has completed."""
        return VersionedDirectory(self.spark, self.path).exists()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, one file per bucket. An interrupted write keeps the previous version."""
        versions = VersionedDirectory(self.spark, self.path)
        version_dir = f"{versions.start()}-{self.buckets}"
        writer = df.select(self.schema.names).repartition(self.buckets, self.key).write
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key, *self.sort_by)
        writer.saveAsTable(
            _catalog_table_name(version_dir),
            "parquet",
            path=self._absolute(version_dir),
        )
        versions.publish(version_dir)

    def read(self) -> DataFrame:
        """Read the current version, using the bucket count it was written with."""
        version_dir = VersionedDirectory(self.spark, self.path).current()
        location = self._absolute(version_dir).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_table_name(version_dir)} ({self.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({', '.join([self.key, *self.sort_by])}) "
            f"INTO {int(version_dir.rpartition('-')[2])} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(_catalog_table_name(version_dir))

    def _absolute(self, version_dir: str) -> str:
        """Fully qualify the path, since the catalog resolves relative paths against Spark's warehouse directory."""
        return files.qualify_path(self.spark, version_dir)


def _catalog_table_name(version_dir: str) -> str:
    return f"spark_catalog.default.econlake_{version_dir.rpartition('/')[2].replace('-', '_')}"
