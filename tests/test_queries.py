"""Tests that compare each built-in query's result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from econlake.queries import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    common_sql,
    corpus,
    corpus_sql,
    embeddings,
    embeddings_sql,
    ingestion,
    ingestion_sql,
    questions,
    questions_sql,
    search,
    search_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_rows, data_dir, physical_plan, run_sql

DATASET = "sf0.01"

EXPECTED_SQL = {
    ingestion.request_grid: ingestion_sql.REQUEST_GRID,
    ingestion.series_fetch_outcomes: ingestion_sql.SERIES_FETCH_OUTCOMES,
    ingestion.report_fetch_outcomes: ingestion_sql.REPORT_FETCH_OUTCOMES,
    ingestion.refetch_plan: ingestion_sql.FAILED_SERIES,
    ingestion.extract_observations: ingestion_sql.RAW_RECORDS,
    ingestion.extract_report_entries: ingestion_sql.REPORT_ENTRIES,
    ingestion.validate_required_fields: ingestion_sql.MISSING_KEYS,
    ingestion.rejected_observations: ingestion_sql.REJECTED_RECORDS,
    ingestion.ingest_indicators: ingestion_sql.INGESTED_OBSERVATIONS,
    ingestion.ingest_report_metadata: ingestion_sql.INGESTED_REPORTS,
    ingestion.land_bronze_by_year: ingestion_sql.YEAR_PROFILE,
    warehouse.clean_observations: common_sql.CLEANED,
    warehouse.build_silver_observations: warehouse_sql.SILVER_VIEW,
    warehouse.dim_countries: common_sql.COUNTRIES,
    warehouse.dim_indicators: warehouse_sql.INDICATORS,
    warehouse.dim_dates: warehouse_sql.FACTS_PER_YEAR,
    warehouse.build_star_schema: warehouse_sql.KEYED_FACTS,
    warehouse.build_source_facts: warehouse_sql.SOURCE_FACTS,
    warehouse.latest_values: warehouse_sql.LATEST_VALUES,
    warehouse.bucketed_latest_values: warehouse_sql.LATEST_VALUES,
    warehouse.quality_report: warehouse_sql.QUALITY_REPORT,
    warehouse.export_serving_tables: warehouse_sql.EXPORTED_ROWS,
    warehouse.gated_publish: warehouse_sql.PUBLISHED_ROWS,
    warehouse.merge_new_fetch: warehouse_sql.MERGED_SILVER,
    warehouse.refresh_served_facts: warehouse_sql.CHANGED_FACTS,
    warehouse.refresh_warehouse: warehouse_sql.REFRESHED_ROWS,
    warehouse.resume_refresh: warehouse_sql.REFRESHED_FACTS,
    audits.check_not_null: audits_sql.NULL_VIOLATIONS,
    audits.check_unique: audits_sql.DUPLICATE_IDENTIFIERS,
    audits.check_unique_combination: audits_sql.DUPLICATE_FIGURES,
    audits.check_relationships: audits_sql.ORPHAN_KEYS,
    audits.check_value_ranges: audits_sql.RANGE_VIOLATIONS,
    audits.check_chunk_integrity: audits_sql.CHUNK_INTEGRITY,
    audits.revision_history: audits_sql.REVISIONS,
    audits.facts_as_of: audits_sql.PAST_AND_PRESENT_FACTS,
    audits.ingestion_run_log: audits_sql.RUN_LOG,
    audits.reconcile_layers: audits_sql.RECONCILIATION,
    serving.timeseries: serving_sql.TIMESERIES,
    serving.bucketed_timeseries: serving_sql.TIMESERIES,
    serving.timeseries_range: serving_sql.TIMESERIES_PAGES,
    serving.range_requests_by_source: serving_sql.SOURCE_PAGES,
    serving.lookup_countries: serving_sql.COUNTRY_LOOKUPS,
    serving.lookup_indicators: serving_sql.INDICATOR_LOOKUPS,
    serving.list_countries: serving_sql.COUNTRY_PAGES,
    serving.list_indicators: serving_sql.INDICATOR_PAGES,
    serving.browse_catalog: serving_sql.CATALOG_PAGES,
    analytics.timeseries_matrix: analytics_sql.BLOC_MATRIX,
    analytics.economy_snapshot: analytics_sql.SNAPSHOTS,
    analytics.compare_countries: analytics_sql.COUNTRY_RANKS,
    analytics.region_income_rollup: analytics_sql.ROLLUP,
    analytics.headline_correlations: analytics_sql.CORRELATIONS,
    analytics.series_coverage: analytics_sql.COVERAGE,
    analytics.yearly_growth: analytics_sql.GROWTH,
    analytics.fill_series_gaps: analytics_sql.FILLED_SERIES,
    analytics.forecast_series: analytics_sql.FORECAST_TARGETS,
    corpus.build_silver_reports: common_sql.REPORTS,
    corpus.load_report_text: corpus_sql.REPORT_TEXTS,
    corpus.chunk_documents: corpus_sql.DOCUMENT_CHUNKS,
    corpus.ingest_report_text: corpus_sql.REPLACED_CHUNKS,
    corpus.index_report_corpus: corpus_sql.INDEXED_REPORTS,
    corpus.withdraw_reports: corpus_sql.DELETED_ROWS,
    corpus.refresh_report_corpus: corpus_sql.CHUNK_REFRESH_CHANGES,
    corpus.chunks_with_metadata: corpus_sql.ENRICHED_CHUNKS,
    corpus.report_topic_trends: corpus_sql.TOPIC_TRENDS,
    embeddings.indicator_embedding_text: embeddings_sql.INDICATOR_TEXTS,
    embeddings.chunk_embedding_text: embeddings_sql.CHUNK_TEXTS,
    embeddings.pending_embeddings: embeddings_sql.PENDING_KEYS,
    embeddings.embed_indicators: embeddings_sql.PENDING_INDICATORS,
    embeddings.embed_chunks: embeddings_sql.PENDING_CHUNKS,
    embeddings.embed_questions: embeddings_sql.QUESTION_EMBEDDING_STATUS,
    embeddings.reembed_outdated_vectors: embeddings_sql.STALE_ITEMS,
    embeddings.upsert_embeddings: embeddings_sql.UPSERTED_VECTORS,
    embeddings.prune_orphan_vectors: embeddings_sql.PRUNED_VECTORS,
    embeddings.classify_indicators: embeddings_sql.CATEGORY_SPLITS,
    search.lexical_search: search_sql.SUBSTRING_HITS,
    search.indexed_lexical_search: search_sql.COUNTED_SUBSTRING_HITS,
    search.maintain_text_index: search_sql.CHANGED_CHUNK_HITS,
    search.ranked_text_search: search_sql.TERM_HITS,
    search.semantic_search: search_sql.NEAREST_INDICATORS,
    search.chunk_search: search_sql.NEAREST_CHUNKS,
    search.pruned_semantic_search: search_sql.NEAREST_CODES,
    search.pruned_chunk_search: search_sql.NEAREST_CHUNKS,
    search.sync_vector_index: search_sql.INDEX_DIFFERENCES,
    search.hybrid_search: search_sql.HYBRID_HITS,
    search.unified_search: search_sql.UNIFIED_HITS,
    questions.question_entities: questions_sql.ENTITIES,
    questions.resolve_country_names: questions_sql.MENTIONED_COUNTRIES,
    questions.match_country_spellings: questions_sql.FUZZY_MATCHED_COUNTRIES,
    questions.question_figures: questions_sql.REQUESTED_FACTS,
    questions.match_question_indicators: questions_sql.MATCHED_INDICATORS,
    questions.retrieve_evidence: questions_sql.EVIDENCE,
    questions.hybrid_evidence: questions_sql.SEARCH_EVIDENCE,
    questions.build_context: questions_sql.CONTEXTS,
    questions.answer_questions: questions_sql.PROMPTS_AND_SOURCES,
    questions.answer_from_reports: questions_sql.CITED_PASSAGES_AND_FIGURES,
    questions.extract_citations: questions_sql.CITATIONS,
    questions.audit_citations: questions_sql.AUDITED_CITATIONS,
    streams.stream_ingest_indicators: ingestion_sql.OBSERVATIONS_WITH_POSITION,
    streams.stream_silver_upsert: streams_sql.STORED_SILVER,
    streams.stream_latest_values: streams_sql.NAMED_LATEST_VALUES,
    streams.stream_load_monitor: streams_sql.HOURLY_LOADS,
    streams.stream_report_chunks: corpus_sql.REPORT_CHUNKS,
    streams.stream_vector_upserts: embeddings_sql.WRITTEN_VECTORS,
    streams.stream_question_answers: streams_sql.ANSWERED_QUESTIONS,
    streams.stream_citation_counts: streams_sql.DAILY_CITATIONS,
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield a future of (rows, plan) per selected query. Run concurrently, since one query leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, data_dir(DATASET))
        return result_df.toArrow(), physical_plan(result_df)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query):
    result, plan = outcomes[query].result()
    assert_same_rows(result, run_sql(data_dir(DATASET), EXPECTED_SQL[query]))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
