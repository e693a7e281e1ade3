"""Shared subcommand options and the context that resolves them into job inputs."""

import argparse
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame

from econlake import schemas
from econlake.models.embedders import HashingEmbedder
from econlake.models.hosted import Endpoint, HostedEmbedder, HostedTextModel
from econlake.models.text import CitationStubModel
from econlake.operators import reports, search
from econlake.operators.chunking import ChunkingConfig
from econlake.operators.inference import GenerationConfig, EmbeddingConfig
from econlake.operators.star import Catalogs, Star
from econlake.plans import warehouse
from econlake.plans.ingestion import ReportScope, SeriesScope
from econlake.plans.lake import NUM_PARTITIONS, Lake
from econlake.plans.refresh import STAGES
from econlake.sources import files
from econlake.sources.inputs import input_path, read_input
from econlake.sources.serving_stores import DEFAULT_SCHEMA, JdbcStore, ServingStore
from econlake.sources.tables import Table


def _codes(text: str) -> list[str]:
    return [code.strip() for code in text.split(",") if code.strip()]


COMMON_ARGS = {
    "--lake": {"required": True, "help": "the root folder of the warehouse's tables"},
    "--inputs": {
        "help": "a folder of <table>.parquet inputs that take the place of the lake's own"
    },
    "--parts": {
        "type": int,
        "default": NUM_PARTITIONS,
        "help": "hash partitions of new report, chunk and vector tables",
    },
}
COUNTRY_ARGS = {
    "--countries": {
        "type": _codes,
        "help": "country codes with commas (default: the whole catalog)",
    }
}
SERIES_ARGS = COUNTRY_ARGS | {
    "--indicators": {
        "type": _codes,
        "help": "indicator codes with commas (default: the whole catalog)",
    },
    "--start-year": {"type": int},
    "--end-year": {"type": int},
}
LISTING_ARGS = COUNTRY_ARGS | {
    "--topic": {},
    "--start-date": {"type": date.fromisoformat},
    "--end-date": {"type": date.fromisoformat},
    "--max-pages": {
        "type": int,
        "help": "pages to read of each listing (default: all)",
    },
}
SAVED_RESPONSE_ARGS = {
    "--fetched-since": {
        "type": date.fromisoformat,
        "help": "ignore responses saved before this UTC day",
    }
}
CHUNKING_ARGS = {
    "--chunk-size": {"type": int, "default": ChunkingConfig.size},
    "--overlap": {"type": int, "default": ChunkingConfig.overlap},
}
SCHEMA_ARGS = {
    "--schema": {"default": DEFAULT_SCHEMA, "help": "the schema of the served tables"}
}
SERVING_ARGS = SCHEMA_ARGS | {
    "--jdbc-catalog": {
        "help": "the Spark JDBC catalog to export to (default: Parquet in the lake)"
    }
}
MODEL_ARGS = {
    "--model-url": {"help": "the base URL of a hosted model"},
    "--model": {"help": "the hosted model's name"},
    "--key-variable": {
        "help": "the executors' environment variable that holds the model's access key"
    },
    "--offline": {
        "action": "store_true",
        "help": "use a stand-in instead of a hosted model, for trial runs",
    },
    "--model-tasks": {"type": int, "help": "how many tasks call the model"},
}
RESUME_ARGS = {
    "--run-id": {"help": "the run to take up"},
    "--stop-before": {"choices": STAGES},
}
UPSTREAM_ARGS = {"--url": {"required": True, "help": "the base URL of the API"}}


@dataclass(frozen=True)
class Invocation:
    """Resolves parsed CLI arguments into the tables and configs that jobs need."""

    lake: Lake
    args: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        spark = self.lake.spark
        input_dir = self.args.inputs
        if input_dir and files.exists(spark, input_path(input_dir, name)):
            return read_input(spark, input_dir, name)
        lake_df = self.lake.read_input(name)
        if lake_df is None:
            raise FileNotFoundError(
                f"neither the lake nor the --inputs folder holds {name}"
            )
        return lake_df

    def adopt(self, name: str, table: Table) -> None:
        """Seed a lake table from the input if it has never been written. Call before an incremental job."""
        if self.lake.read_input(name) is None:
            table.replace(self.table(name))

    def saved_pages(self) -> DataFrame:
        pages = self.table("source_pages")
        since = self.args.fetched_since
        return (
            pages.filter(
                pages["fetched_at"] >= datetime.combine(since, time(), timezone.utc)
            )
            if since
            else pages
        )

    def catalogs(self) -> Catalogs:
        return Catalogs(self.table("country_catalog"), self.table("indicator_catalog"))

    def current_reports(self) -> DataFrame:
        return reports.current(self.table("bronze_reports"))

    def item_vectors(self) -> DataFrame:
        return search.item_vectors(
            *map(self.table, ("vector_store", "indicator_catalog", "bronze_chunks"))
        )

    def series_scope(self) -> SeriesScope:
        return SeriesScope(
            self.args.countries,
            self.args.indicators,
            self.args.start_year,
            self.args.end_year,
        )

    def report_scope(self) -> ReportScope:
        args = self.args
        return ReportScope(
            args.countries, args.topic, args.start_date, args.end_date, args.max_pages
        )

    def chunking(self) -> ChunkingConfig:
        return ChunkingConfig(self.args.chunk_size, self.args.overlap)

    def store(self) -> ServingStore:
        if self.args.jdbc_catalog:
            return JdbcStore(self.lake.spark, self.args.jdbc_catalog, self.args.schema)
        return self.lake.serving_store(self.args.schema)

    def served_star(self) -> Star:
        store = self.lake.serving_store(self.args.schema)
        if store.read(schemas.FACT_TABLE) is None:
            raise FileNotFoundError(
                f"no facts have been published to the lake's {self.args.schema} schema"
            )
        return warehouse.served_star(self.lake.spark, store)

    def embedding(self) -> EmbeddingConfig:
        endpoint = self._endpoint()
        model = (
            HostedEmbedder(endpoint, self.args.model) if endpoint else HashingEmbedder()
        )
        return EmbeddingConfig(model, tasks=self.args.model_tasks)

    def answering(self) -> GenerationConfig:
        endpoint = self._endpoint()
        model = (
            HostedTextModel(endpoint, self.args.model)
            if endpoint
            else CitationStubModel()
        )
        return GenerationConfig(model, tasks=self.args.model_tasks)

    def _endpoint(self) -> Endpoint | None:
        if self.args.offline:
            return None
        if not (self.args.model_url and self.args.model):
            raise ValueError(
                "give --model-url and --model, or --offline for a stand-in"
            )
        return Endpoint(self.args.model_url, self.args.key_variable)
