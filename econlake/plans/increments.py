"""Incremental updates that propagate new fetches and report versions to the serving layer, writing only changed rows."""

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    when,
    xxhash64,
)

from econlake import schemas
from econlake.operators import gram_lists, quality, silver, star, vector_table
from econlake.operators.chunking import ChunkingConfig
from econlake.operators.inference import EmbeddingConfig
from econlake.operators.joins import KeyFilter, force_sort_merge_join
from econlake.operators.silver import FIGURE_KEY
from econlake.operators.star import Catalogs, Star
from econlake.operators.vector_table import CHUNK_REF_TYPE, VECTOR_KEY
from econlake.plans import ingestion, vectors, warehouse
from econlake.plans.ingestion import SeriesScope
from econlake.plans.lake import Lake
from econlake.plans.text_indexes import GramIndex, TermLists
from econlake.schemas import FACT_TABLE, LATEST_TABLE, SERVING_KEYS
from econlake.session import materialize
from econlake.sources.serving_stores import ServingStore, cast_to_serving_types

_FACT_KEY = list(SERVING_KEYS[FACT_TABLE])
_SERIES_KEY = list(SERVING_KEYS[LATEST_TABLE])


def refresh_served_facts(
    lake: Lake,
    store: ServingStore,
    saved_pages: DataFrame,
    catalogs: Catalogs,
    scope: SeriesScope = SeriesScope(),
) -> DataFrame:
    """Ingest, merge, validate and publish a batch; return the changed facts with their previous values.

    Data quality tests run on the fact table as it would be after the upsert, and a failure raises
    `DataQualityError` before anything is published. Each step diffs the served state against the expected
    state, so the job is idempotent: rerunning a batch completes an interrupted run and is otherwise a no-op.
    """
    batch_facts = _merge_batch_facts(lake, saved_pages, catalogs, scope)
    series_filter = KeyFilter.of(batch_facts, _SERIES_KEY)
    served_star = warehouse.served_star(lake.spark, store)
    changes, series_facts = _publish_facts(
        lake, store, served_star, batch_facts, series_filter
    )
    served_star = served_star._replace(fact_economic_indicators=series_facts)
    _publish_latest_values(store, served_star, batch_facts, series_filter)

    latest_keys = series_filter.near(store.read(LATEST_TABLE)).select(
        *_FACT_KEY, lit(True).alias("is_latest")
    )
    return (
        served_star.resolved(changes)
        .join(latest_keys, _FACT_KEY, "left")
        .select(
            *FIGURE_KEY,
            when(isnull("old"), "inserted").otherwise("updated").alias("action"),
            col("old.value").alias("old_value"),
            col("old.source").alias("old_source"),
            "value",
            "source",
            isnotnull("is_latest").alias("is_latest"),
        )
    )


def refresh_report_corpus(
    lake: Lake,
    current_reports: DataFrame,
    downloads: DataFrame,
    embedding: EmbeddingConfig,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Replace the chunks of downloaded reports, embed new and changed text, and delete orphaned vectors.

    Returns each `ref_id` with its final `model_input` and its `action`: 'added', 'replaced', 'kept',
    'removed', or 'failed' if the model returned no vector. Each vector's input hash is persisted
    before any chunk changes, so the next run can recover from an interruption or a failed model call.
    """
    chunk_vectors = lake.vectors.read().filter(col("ref_type") == CHUNK_REF_TYPE)
    input_hashes = chunk_vectors.select(
        *VECTOR_KEY, vector_table.extract_input_hash("metadata").alias("own_md5")
    )
    missing_hashes = input_hashes.filter(isnull("own_md5")).join(
        lake.vector_inputs.read(), VECTOR_KEY, "left_anti"
    )
    inferred_inputs = missing_hashes.join(
        vector_table.build_chunk_items(lake.chunks.read()), VECTOR_KEY, "left"
    )
    lake.vector_inputs.append(
        inferred_inputs.withColumn("input_md5", md5("model_input"))
    )
    stored_hashes = input_hashes.join(
        lake.vector_inputs.read(), VECTOR_KEY, "left"
    ).withColumn("has_vector", lit(True))

    ingestion.ingest_texts(lake, current_reports, downloads, chunking)
    action = (
        when(isnull("model_input"), "removed")
        .when(isnull("has_vector"), "added")
        .when(md5("model_input") == coalesce("own_md5", "input_md5"), "kept")
        .otherwise("replaced")
    )
    joined = vector_table.build_chunk_items(lake.chunks.read()).join(
        stored_hashes, VECTOR_KEY, "full"
    )
    change_plan = materialize(
        joined.select(*VECTOR_KEY, action.alias("action"), "model_input"),
        "corpus-changes",
    )

    needs_vector = col("action").isin("added", "replaced")
    removed = change_plan.filter(col("action") == "removed")
    embedded = vectors.embed_items(lake, change_plan.filter(needs_vector), embedding)
    embedded = embedded.select(*VECTOR_KEY, lit(True).alias("embedded"))
    lake.vectors.remove(removed.select(VECTOR_KEY))
    final_action = when(needs_vector & isnull("embedded"), "failed").otherwise(
        col("action")
    )
    return (
        change_plan.join(embedded, VECTOR_KEY, "left")
        .withColumn("action", final_action)
        .drop("embedded")
    )


def ingest_indexed_texts(
    lake: Lake,
    index: GramIndex | TermLists,
    current_reports: DataFrame,
    downloads: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Replace the chunks of downloaded reports, update their text index, and return each chunk's `change`.

    The index is diffed against the whole chunk table rather than this run's chunks, so it also
    recovers from a run that was interrupted between the table write and the index update.
    """
    ingestion.ingest_texts(lake, current_reports, downloads, chunking)
    return index.update(gram_lists.chunk_texts(lake.chunks.read()))


def _merge_batch_facts(
    lake: Lake, saved_pages: DataFrame, catalogs: Catalogs, scope: SeriesScope
) -> DataFrame:
    """Append the batch to Bronze idempotently, and build its facts from all Bronze versions of its observations."""
    batch_id = _compute_batch_fingerprint(saved_pages, catalogs, scope)
    batch = silver.clean(
        ingestion.ingest_indicators(
            lake, saved_pages, catalogs, scope, append=True, label=batch_id
        )
    )
    if lake.silver.exists():
        lake.silver.append(silver.newest_per_figure(batch), batch_id)
    bronze = lake.read_input("bronze_observations")
    versions = batch
    if bronze is not None:
        versions = (
            KeyFilter.of(batch, silver.SERIES_KEY)
            .near(silver.clean(bronze))
            .join(batch, list(FIGURE_KEY), "left_semi")
        )
    return materialize(
        star.build(
            versions, catalogs, datetime.now(timezone.utc)
        ).fact_economic_indicators,
        "due-facts",
    )


def _publish_facts(
    lake: Lake,
    store: ServingStore,
    served_star: Star,
    batch_facts: DataFrame,
    series_filter: KeyFilter,
) -> tuple[DataFrame, DataFrame]:
    """Validate and upsert the changed facts.

    Returns the changed facts as read back, with their `old` values, and all post-upsert facts that match
    `series_filter`. Several steps need the matching facts, so they are read from the served table only once.
    """
    existing_facts = materialize(
        series_filter.near(served_star.fact_economic_indicators), "served-series"
    )
    changes = materialize(
        _changes(
            batch_facts,
            force_sort_merge_join(existing_facts),
            _FACT_KEY,
            ["value", "source"],
        ),
        "fact-changes",
    )
    upserts = changes.select(schemas.FACTS.names)
    series_facts = materialize(
        existing_facts.join(upserts, _FACT_KEY, "left_anti").unionByName(upserts),
        "touched-series",
    )
    merged_facts = series_facts.unionByName(
        series_filter.far(served_star.fact_economic_indicators)
    )
    warehouse.require_tests_passed(
        lake,
        "fact_report",
        quality.run_hashed_fact_tests(FACT_TABLE, merged_facts, served_star),
    )
    if upserts.isEmpty():
        return changes, series_facts
    lake.gold[FACT_TABLE].append(upserts)
    store.upsert(FACT_TABLE, cast_to_serving_types(upserts))
    written_facts = series_filter.near(store.read_last_write(FACT_TABLE))
    return (
        changes.select(*_FACT_KEY, "old").join(written_facts, _FACT_KEY),
        series_facts,
    )


def _publish_latest_values(
    store: ServingStore,
    served_star: Star,
    batch_facts: DataFrame,
    series_filter: KeyFilter,
) -> None:
    if store.read(LATEST_TABLE) is None:
        warehouse.export_latest_values(batch_facts.sparkSession, store)
        return
    affected_facts = served_star.fact_economic_indicators.join(
        batch_facts, _SERIES_KEY, "left_semi"
    )
    latest_values = cast_to_serving_types(
        served_star._replace(fact_economic_indicators=affected_facts).latest_values()
    )
    previous_values = series_filter.near(store.read(LATEST_TABLE))
    changes = materialize(
        _changes(
            latest_values, previous_values, _SERIES_KEY, ["year", "value", "source"]
        ),
        "moved",
    )
    if not changes.isEmpty():
        store.upsert(LATEST_TABLE, changes.select(latest_values.columns))


def _changes(
    source_df: DataFrame,
    target_df: DataFrame,
    key: list[str],
    compare_columns: list[str],
) -> DataFrame:
    """Return the source rows that are new or differ in `compare_columns`, with the target's values as `old`."""
    joined = source_df.join(
        target_df.select(*key, struct(*compare_columns).alias("old")), key, "left"
    )
    return joined.filter(~struct(*compare_columns).eqNullSafe(col("old")))


def _compute_batch_fingerprint(
    saved_pages: DataFrame, catalogs: Catalogs, scope: SeriesScope
) -> str:
    """Hash the inputs that determine which rows a batch ingests, ignoring page order and duplicate pages."""
    key_dfs = (
        saved_pages.select("fetch_id", "page", "attempt", "fetched_at").distinct(),
        catalogs.countries.select("country_code"),
        catalogs.indicators.select("indicator_code"),
    )
    hashes = [df.agg(bit_xor(xxhash64("*"))).first()[0] for df in key_dfs]
    return "batch-" + hashlib.sha256(repr((hashes, scope)).encode()).hexdigest()
