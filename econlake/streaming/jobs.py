"""Streaming jobs that keep lake tables up to date.

Values can be revised months after they are first loaded, so no job uses a watermark and late data
is never dropped. Each micro-batch writes only its changes, labeled with the query ID and batch ID,
which makes replaying a batch after a restart idempotent. Jobs compact their appends as they run,
so the number of files that a batch reads does not grow with the table's history.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from econlake.operators import (
    citations,
    fetches,
    gram_lists,
    profiles,
    records,
    reports,
    silver,
    star,
)
from econlake.operators.chunking import ChunkingConfig
from econlake.operators.inference import GenerationConfig
from econlake.operators.joins import skew_join
from econlake.operators.star import Catalogs
from econlake.plans import answers, ingestion, vectors
from econlake.plans.lake import Lake
from econlake.plans.text_indexes import GramIndex
from econlake.session import materialize
from econlake.sources.tables import Table


@dataclass(frozen=True)
class StreamingJobs:
    """Starts a lake's streaming jobs and stores their checkpoints under the lake root.

    With a trigger `interval` such as '5 minutes', a job keeps running; otherwise it stops once it has caught up.
    """

    lake: Lake
    interval: str | None = None

    def ingest_indicators(
        self, source_pages: DataFrame, catalogs: Catalogs
    ) -> StreamingQuery:
        """Ingest each fetch's records once all its pages are valid; see `Lake.streamed_observations`.

        Pages are staged in a table rather than in streaming state. Every fetch in a batch is revalidated
        against all its pages, since a later attempt can complete, change or invalidate it.
        """
        staging_table = self.lake.streamed_pages

        def ingest_batch(batch_df: DataFrame, label: str) -> None:
            new_pages = catalogs.keep_known(
                batch_df.filter(col("endpoint") == fetches.SERIES_ENDPOINT)
            )
            staging_table.append(new_pages, label)
            fetch_ids = new_pages.select("fetch_id").distinct()
            valid_pages = fetches.validate_pagination(
                fetches.series_pages(staging_table.lookup(fetch_ids))
            ).valid
            # Add a key-only tombstone row per fetch so its earlier records are superseded even if it now has none.
            records_df = records.observations(
                fetches.explode_series_records(valid_pages)
            ).unionByName(fetch_ids, allowMissingColumns=True)
            self.lake.streamed_records.append(records_df, label)

        return self._start(
            "ingest_indicators",
            source_pages,
            ingest_batch,
            [staging_table, self.lake.streamed_records],
        )

    def rejected_records(self) -> DataFrame:
        """Return the records from ingested fetches that could not be converted to observations."""
        return records.rejected_records(self.lake.streamed_records.read())

    def upsert_silver(self, bronze: DataFrame) -> StreamingQuery:
        """Upsert Bronze rows into Silver. A late row with an older ingestion time never overwrites a newer one."""

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            self.lake.silver.append(silver.observations(batch_df), label)

        return self._start("silver", bronze, upsert_batch, [self.lake.silver])

    def track_latest_values(
        self, bronze: DataFrame, catalogs: Catalogs
    ) -> StreamingQuery:
        """Maintain the latest year's value for each cataloged series, enriched with the catalog names."""

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            latest_df = star.build_latest_facts(batch_df, catalogs)
            enriched_df = latest_df.join(catalogs.countries, "country_code").join(
                catalogs.indicators, "indicator_code"
            )
            self.lake.latest_values.append(enriched_df, label)

        return self._start(
            "latest_values", bronze, upsert_batch, [self.lake.latest_values]
        )

    def monitor_loads(self, bronze: DataFrame, catalogs: Catalogs) -> StreamingQuery:
        """Maintain counts of rows and data quality issues per hour and source."""

        def profile_batch(batch_df: DataFrame, label: str) -> None:
            self.lake.hourly_loads.append(
                profiles.profile_by_hour_and_source(batch_df, catalogs), label
            )

        return self._start("loads", bronze, profile_batch, [self.lake.hourly_loads])

    def count_citations(
        self, chat_log: DataFrame, indicators: DataFrame
    ) -> StreamingQuery:
        """Maintain daily counts of the replies that cite each indicator, counting each question once."""

        def write_counts(batch_df: DataFrame, label: str) -> None:
            # Streaming state is saved only when the batch is evaluated, so materialize it even on a replay. Use the
            # lake's session, because adaptive query execution is disabled in a stateful stream's own session.
            counts_df = materialize(batch_df, "citation-counts", self.lake.spark)
            self.lake.daily_citations.append(
                counts_df.join(indicators, "indicator_code"), label
            )

        return self._start(
            "citations",
            citations.count_daily_citations(chat_log),
            write_counts,
            [self.lake.daily_citations],
            "update",
        )

    def chunk_reports(
        self,
        downloads: DataFrame,
        current_reports: DataFrame,
        chunking_config: ChunkingConfig = ChunkingConfig(),
    ) -> StreamingQuery:
        """Maintain the chunks of each report's latest edition, even when editions arrive out of order."""
        report_urls = materialize(
            current_reports.filter(col("txt_url") != "").select("doc_id", "txt_url"),
            "report-urls",
        )

        def chunk_batch(batch_df: DataFrame, label: str) -> None:
            new_editions = materialize(
                reports.newest_editions(batch_df).join(
                    report_urls, "txt_url", "left_semi"
                ),
                "editions",
            )
            self.lake.editions.append(new_editions, label)
            latest_editions = self.lake.editions.lookup(new_editions.select("txt_url"))
            texts_df = skew_join(
                report_urls, latest_editions, ["txt_url"]
            ).withColumnRenamed("body", "text")
            self.lake.chunks.append(
                ingestion.report_chunks(texts_df, chunking_config), label
            )

        return self._start(
            "report_chunks",
            downloads,
            chunk_batch,
            [self.lake.editions, self.lake.chunks],
        )

    def upsert_vectors(self, updates: DataFrame) -> StreamingQuery:
        """Upsert incoming vectors into the vector table."""
        return self._start(
            "vectors", updates, partial(vectors.upsert, self.lake), [self.lake.vectors]
        )

    def answer_questions(
        self,
        chat_log: DataFrame,
        indicators: DataFrame,
        facts: DataFrame,
        generation_config: GenerationConfig,
    ) -> StreamingQuery:
        """Answer each question once, no matter how far apart its duplicates arrive. Every batch reads `facts`.

        The stored catalog index is refreshed at startup and reused for all batches.
        """
        index = GramIndex.of_catalog(self.lake)
        index.update(gram_lists.catalog_texts(indicators))

        def answer_batch(batch_df: DataFrame, _: str) -> None:
            answers.answer_questions(
                self.lake, batch_df, indicators, facts, generation_config, index
            )

        return self._start("answers", chat_log, answer_batch, [self.lake.answers])

    def _start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        output_tables: Sequence[Table],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"{name}-{query_id}-{batch_id}")
            for table in output_tables:
                table.fold()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.lake.root}/_streams/{name}"
        ).start()
