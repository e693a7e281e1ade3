"""Serving stores for the Gold tables. A new table is fully loaded before it replaces the existing one."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from econlake.schemas import SERVING_KEYS
from econlake.sources import files
from econlake.sources.tables import Table, last_written

DEFAULT_SCHEMA = "gold"
_PASSTHROUGH_TYPES = (
    DoubleType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class ServingStore(Protocol):
    """Interface to a database schema that holds serving tables."""

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the serving table with `df`."""

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert `df` on the table's SERVING_KEYS, leaving all other rows unchanged."""

    def read(self, name: str) -> DataFrame | None:
        """Return the serving table, or None if it does not exist."""

    def read_last_write(self, name: str) -> DataFrame:
        """Return all rows of the table's last write, possibly along with other current rows."""


def cast_to_serving_types(df: DataFrame) -> DataFrame:
    """Cast integers to long, keep doubles, booleans, dates and timestamps, and cast everything else to string."""

    def cast_field(field: StructField) -> Column:
        if isinstance(field.dataType, _PASSTHROUGH_TYPES):
            return col(field.name)
        return col(field.name).cast(
            "long" if isinstance(field.dataType, IntegralType) else "string"
        )

    return df.select(*map(cast_field, df.schema))


@dataclass(frozen=True)
class ParquetStore:
    """Serving store backed by Parquet tables under `root/schema`. Requires no database server."""

    spark: SparkSession
    root: str
    schema: str = DEFAULT_SCHEMA

    def create_schema(self) -> None:
        files.create_directory(self.spark, f"{self.root}/{self.schema}")

    def replace(self, name: str, df: DataFrame) -> None:
        self._table(name).replace(df)

    def upsert(self, name: str, df: DataFrame) -> None:
        self._table(name).append(df)
        self._table(name).fold()

    def read(self, name: str) -> DataFrame | None:
        table = self._table(name)
        return table.read() if table.exists() else None

    def read_last_write(self, name: str) -> DataFrame:
        """Return the last commit's rows. Each key's latest commit wins, so all are current, even after compaction."""
        return self._table(name).read_last_write()

    def _table(self, name: str) -> Table:
        key = SERVING_KEYS.get(name, ())
        return Table(
            self.spark,
            f"{self.root}/{self.schema}/{name}",
            key=key,
            merge=partial(last_written, key=key),
        )


@dataclass(frozen=True)
class JdbcStore:
    """Serving store backed by a database registered in the session as a JDBC catalog.

    The URL and credentials come from the Spark settings `spark.sql.catalog.<catalog>.*`.
    `connections` limits the number of concurrent write tasks.
    """

    spark: SparkSession
    catalog: str
    schema: str = DEFAULT_SCHEMA
    connections: int = 16

    def __post_init__(self) -> None:
        if (
            self.spark.conf.get(f"spark.sql.catalog.{self.catalog}", None)
            != _JDBC_CATALOG
        ):
            raise ValueError(f"set spark.sql.catalog.{self.catalog} to {_JDBC_CATALOG}")

    def create_schema(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.catalog, self.schema)}"
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Load a staging table, back up the current one, then swap. A failure at any step leaves a readable table."""
        staging_table = _quote_identifier(self.catalog, self.schema, f"{name}_staged")
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        df.coalesce(self.connections).writeTo(staging_table).create()
        if current_table := self._find(name):
            self._drop(f"{name}_former")
            self._rename(current_table, f"{name}_former")
        self._rename(staging_table, name)
        self._drop(f"{name}_former")

    def upsert(self, name: str, df: DataFrame) -> None:
        """Merge `df` with the existing rows and replace the table, because Spark cannot MERGE into a JDBC table."""
        existing_df = self.read(name)
        key = list(SERVING_KEYS[name])
        self.replace(
            name,
            (
                df
                if existing_df is None
                else df.unionByName(existing_df.join(df, key, "left_anti"))
            ),
        )

    def read(self, name: str) -> DataFrame | None:
        table = self._find(name) or self._find(f"{name}_former")
        return self.spark.table(table) if table else None

    def read_last_write(self, name: str) -> DataFrame:
        """Return the whole table, since every write rewrites it in full."""
        return self.read(name)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {table} RENAME TO {_quote_identifier(self.schema, new_name)}"
        )

    def _drop(self, name: str) -> None:
        if table := self._find(name):
            self.spark.sql(f"DROP TABLE {table}")

    def _find(self, name: str) -> str | None:
        """Return the table's fully qualified name, if it exists. Some databases uppercase the name on rename."""
        candidates = (
            _quote_identifier(self.catalog, self.schema, variant)
            for variant in (name, name.upper())
        )
        return next(filter(self.spark.catalog.tableExists, candidates), None)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
