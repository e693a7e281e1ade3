"""Definitions of all lake tables, stored under a single root directory."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull
from pyspark.sql.types import StructType

from econlake import schemas
from econlake.operators import profiles, reports, silver, vector_table
from econlake.operators.star import Catalogs, Star
from econlake.operators.validation import ValidationResult
from econlake.session import new_scratch_path
from econlake.sources.bucketed_tables import BucketedTable
from econlake.sources.counted_tables import CountedTable
from econlake.sources.hashed_tables import HashPartitionedTable
from econlake.sources.serving_stores import DEFAULT_SCHEMA, ParquetStore
from econlake.sources.tables import Table, last_written

NUM_PARTITIONS = 16


class Lake:
    """The warehouse's tables. `root` may be on any file system shared by all executors.

    Reports, chunks and vectors are hash-partitioned by report into `parts` partitions. The count is
    fixed by each table's first write, so size it for the lake's expected growth. Bucketed fact tables
    use the writing session's shuffle partition count as their bucket count.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = NUM_PARTITIONS):
        self.spark = spark
        self.root = root.rstrip("/")
        report_partitioning = {
            "kind": HashPartitionedTable,
            "parts": parts,
            "owner": partial(col, "doc_id"),
        }

        self.countries = self.table("catalogs/countries", schemas.COUNTRY_CATALOG)
        self.indicators = self.table("catalogs/indicators", schemas.INDICATOR_CATALOG)

        self.saved_pages = self.table("raw/pages", schemas.SOURCE_PAGES)
        self.downloads = self.table("raw/downloads", schemas.DOWNLOADS)
        self.streamed_pages = self.table(
            "raw/streamed_pages", schemas.SOURCE_PAGES, sort_by=("fetch_id", "page")
        )
        self.editions = self.table(
            "raw/editions",
            schemas.DOWNLOADS,
            sort_by=("txt_url",),
            key=("txt_url",),
            merge=reports.newest_editions,
        )

        self.observations = self.table("bronze/observations", schemas.OBSERVATIONS)
        self.observations_by_year = self.table(
            "bronze/by_year", schemas.OBSERVATIONS, partition_by=("year",)
        )
        self.streamed_records = self._replaced_by_key(
            "bronze/streamed_records", schemas.SERIES_RECORDS, "fetch_id"
        )
        self.reports = self.table(
            "bronze/reports", schemas.REPORTS, **report_partitioning
        )
        self.chunks = self._replaced_by_key(
            "bronze/chunks", schemas.CHUNKS, "doc_id", **report_partitioning
        )

        self.silver = self.table(
            "silver/observations",
            schemas.OBSERVATIONS,
            key=silver.FIGURE_KEY,
            merge=silver.newest_per_figure,
        )
        self.built_silver = self.table(
            "silver/as_last_built", schemas.OBSERVATIONS, CountedTable
        )

        self.gold = {
            name: self.table(f"gold/{name}", schemas.GOLD[name], CountedTable)
            for name in schemas.DIMENSIONS
        }
        series_key, fact_key = (
            schemas.SERVING_KEYS[name]
            for name in (schemas.LATEST_TABLE, schemas.FACT_TABLE)
        )
        fact_table = self._replaced_by_key(
            f"gold/{schemas.FACT_TABLE}", schemas.FACTS, *fact_key, kind=CountedTable
        )
        self.gold[schemas.FACT_TABLE] = replace(fact_table, sort_by=series_key)
        self.source_facts = self._bucketed(
            "gold/source_facts", schemas.SOURCE_FACTS, *series_key
        )
        self.series_facts = self._bucketed(
            "gold/series_facts", schemas.SERIES_FACTS, "series_key", "year"
        )
        self.latest_values = self.table(
            "gold/latest_values",
            schemas.OBSERVATIONS,
            key=silver.SERIES_KEY,
            merge=silver.latest_per_series,
        )

        self.vectors = self.table(
            "vectors/current",
            schemas.VECTORS,
            **report_partitioning
            | {"owner": lambda: coalesce(vector_table.extract_doc_id(), "ref_id")},
            sort_by=tuple(vector_table.VECTOR_KEY),
            key=tuple(vector_table.VECTOR_KEY),
            merge=vector_table.merge,
        )
        self.vector_inputs = self.table("vectors/inputs", schemas.VECTOR_INPUTS)
        self.question_vectors = self.table("vectors/questions")
        self.answers = self.table("answers", schemas.ANSWERS)
        self.report_answers = self.table("report_answers", schemas.REPORT_ANSWERS)

        self.category_model = self.table("learned/category_model")
        self.proposed_categories = self.table("learned/proposed_categories")
        self.forecasts = self.table("learned/forecasts")

        self.hourly_loads = self.table(
            "monitors/loads",
            schemas.HOURLY_LOADS,
            key=("window_start", "source"),
            merge=profiles.add_up_hours,
        )
        self.daily_citations = self._replaced_by_key(
            "monitors/citations", schemas.DAILY_CITATIONS, "asked_on", "indicator_code"
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, parts: int = 1, **seed_tables: DataFrame
    ) -> "Lake":
        """Create a temporary lake in the shared scratch directory.

        Tables named in `seed_tables` are seeded with the given DataFrames without copying; the rest start empty.
        """
        lake = cls(spark, new_scratch_path(spark, "lake"), parts)
        for name, df in seed_tables.items():
            setattr(lake, name, replace(getattr(lake, name), origin=df))
        return lake

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        kind: type[Table] = Table,
        **options,
    ) -> Table:
        """Return the table at the given path relative to the lake root."""
        return kind(self.spark, f"{self.root}/{name}", schema, **options)

    def streamed_observations(self) -> DataFrame:
        """Return the valid observations emitted by the ingestion stream, each with its position in its fetch."""
        valid_records = self.streamed_records.read().filter(
            isnotnull("page") & isnull("reason")
        )
        return valid_records.select(
            "fetch_id", "page", "record_index", *schemas.OBSERVATIONS.names
        )

    def read_input(self, name: str) -> DataFrame | None:
        """Read the lake table for an input name, or return None if there is none. Bronze includes streamed rows."""
        if name == "bronze_observations" and self.streamed_records.exists():
            return self.observations.read().union(
                self.streamed_observations().select(schemas.OBSERVATIONS.names)
            )
        table = {
            "country_catalog": self.countries,
            "indicator_catalog": self.indicators,
            "source_pages": self.saved_pages,
            "report_texts": self.downloads,
            "bronze_observations": self.observations,
            "bronze_reports": self.reports,
            "bronze_chunks": self.chunks,
            "vector_store": self.vectors,
        }.get(name)
        return table.read() if table and table.exists() else None

    def side_output(self, name: str) -> Table:
        """Return a side output table, used for rejected rows, failures, metrics and test reports."""
        return self.table(f"side_outputs/{name}")

    def admit(self, validation: ValidationResult, side_output: str) -> DataFrame:
        """Write the rejected rows to a side output, and return the valid rows."""
        self.side_output(side_output).replace(validation.rejected)
        return validation.valid

    def serving_store(self, schema: str = DEFAULT_SCHEMA) -> ParquetStore:
        """Return a Parquet serving store inside the lake."""
        return ParquetStore(self.spark, f"{self.root}/serving", schema)

    def catalogs(self) -> Catalogs:
        """Read the stored catalogs."""
        return Catalogs(self.countries.read(), self.indicators.read())

    def star(self) -> Star:
        """Read the most recently built Gold tables as a star schema."""
        return Star(**{name: table.read() for name, table in self.gold.items()})

    def import_vectors(self, store: DataFrame) -> None:
        """Initialize the vector table from another store's vectors. Does nothing if the table already exists."""
        if not self.vectors.exists():
            self.vectors.replace(vector_table.from_store(store))

    def compact(self) -> None:
        """Compact every upserted or sorted table into a single snapshot."""
        for table in vars(self).values():
            if isinstance(table, Table) and (table.merge or table.sort_by):
                table.compact()

    def _replaced_by_key(
        self, name: str, schema: StructType, *key: str, **options
    ) -> Table:
        return self.table(
            name, schema, key=key, merge=partial(last_written, key=key), **options
        )

    def _bucketed(
        self, name: str, schema: StructType, key: str, *sort_by: str
    ) -> BucketedTable:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return BucketedTable(
            self.spark, f"{self.root}/{name}", schema, key, num_buckets, sort_by
        )
