"""End-to-end pipelines for the monthly warehouse refresh and for indexing the report corpus."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from econlake import schemas
from econlake.operators import reports, vector_table
from econlake.operators.chunking import ChunkingConfig
from econlake.operators.inference import EmbeddingConfig
from econlake.operators.star import Catalogs
from econlake.plans import ingestion, vectors, warehouse
from econlake.plans.ingestion import ReportScope, SeriesScope
from econlake.plans.lake import Lake
from econlake.retries import RetryPolicy
from econlake.sources import files
from econlake.sources.serving_stores import ServingStore

log = logging.getLogger(__name__)

STAGES = ("ingest", "transform", "test", "export_dimensions", "export_facts", "embed")

# Completion markers for these stages are tied to the Gold table versions. If another job rebuilds Gold
# before a run is resumed, the stages rerun so that untested data is never exported.
_GOLD_DEPENDENT_STAGES = ("test", "export_dimensions", "export_facts")


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails on every attempt."""

    def __init__(self, stage: str):
        super().__init__(f"the refresh failed in its {stage} stage")
        self.stage = stage


@dataclass(frozen=True)
class RefreshPipeline:
    """A single refresh run, from saved API pages to serving tables and indicator vectors.

    Rerunning with the same `run_id` resumes after the last completed stage. A new id restarts
    from the first stage without creating duplicates.
    """

    lake: Lake
    store: ServingStore
    saved_pages: DataFrame
    catalogs: Catalogs
    embedding: EmbeddingConfig
    scope: SeriesScope = SeriesScope()
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    retry: RetryPolicy = RetryPolicy(attempts=3, on=(Exception,))

    def run(self, stop_before: str | None = None) -> bool:
        """Run the stages in order, up to but excluding `stop_before`. Return False if a data quality test failed."""
        lake = self.lake
        stage_actions = {
            "ingest": lambda: ingestion.ingest_indicators(
                lake, self.saved_pages, self.catalogs, self.scope
            ),
            "transform": lambda: warehouse.build_layers(
                lake, lake.observations.read(), self.catalogs
            ),
            "test": lambda: warehouse.check_quality(lake),
            "export_dimensions": lambda: warehouse.export_gold(
                lake, self.store, list(schemas.DIMENSIONS)
            ),
            "export_facts": lambda: warehouse.export_gold(
                lake, self.store, [schemas.FACT_TABLE]
            ),
            "embed": lambda: vectors.embed_missing(
                lake,
                vector_table.build_indicator_items(self.catalogs.indicators),
                self.embedding,
            ),
        }
        for stage in STAGES[: STAGES.index(stop_before) if stop_before else None]:
            self._run_once(stage, stage_actions[stage])
            if stage == "test" and not warehouse.read_last_quality_result(lake).passed:
                log.error("data tests failed, so nothing is exported or embedded")
                return False
        return True

    def summary(self) -> DataFrame:
        """Return each table's current row count in the lake and the serving store, with the data quality result."""
        tables = {
            "bronze_observations": self.lake.observations.read(),
            "vector_store": self.lake.vectors.read(),
        }
        served_counts = warehouse.count_table_rows(
            warehouse.served_star(self.lake.spark, self.store)._asdict(), "served_rows"
        )
        return (
            warehouse.count_table_rows(tables, "row_count")
            .union(warehouse.built_rows(self.lake, "row_count"))
            .join(served_counts, "table_name", "left")
            .withColumn(
                "checks_passed",
                lit(warehouse.read_last_quality_result(self.lake).passed),
            )
        )

    def _run_once(self, stage: str, action: Callable[[], object]) -> None:
        marker_path = f"{self.lake.root}/_runs/{self.run_id}/{stage}"
        if stage in _GOLD_DEPENDENT_STAGES:
            marker_path += "".join(
                f"-{table.version()}" for table in self.lake.gold.values()
            )
        if files.exists(self.lake.spark, marker_path):
            log.info("run %s has already finished its %s stage", self.run_id, stage)
            return
        try:
            self.retry.call(action)
        except Exception as error:
            raise StageFailedError(stage) from error
        files.create_marker(self.lake.spark, marker_path)


def index_reports(
    lake: Lake,
    saved_pages: DataFrame,
    countries: DataFrame,
    downloads: DataFrame,
    embedding: EmbeddingConfig,
    scope: ReportScope = ReportScope(),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Ingest, chunk and embed the listed reports, and return chunk and vector counts per report.

    Chunks are replaced per report and only missing vectors are computed, so a restart creates no duplicates.
    """
    current_reports = reports.current(
        ingestion.ingest_reports(lake, saved_pages, countries, scope)
    )
    chunks = ingestion.ingest_texts(lake, current_reports, downloads, chunking)
    new_vectors = vectors.embed_missing(
        lake, vector_table.build_chunk_items(chunks), embedding
    )
    report_stats = (
        chunks.join(new_vectors, col("chunk_id") == col("ref_id"), "left")
        .groupBy("doc_id")
        .agg(
            count("*").cast("int").alias("chunk_count"),
            F.sum("char_count").alias("chunk_chars"),
            count("ref_id").cast("int").alias("vectors_added"),
        )
    )
    return (
        current_reports.select("doc_id", "title")
        .join(report_stats, "doc_id", "left")
        .fillna(0)
    )
