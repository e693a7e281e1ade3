"""DuckDB SQL for the expected results of the embedding queries, excluding model-generated vectors."""

from econlake.queries.common_sql import IS_SEARCHABLE_EMBEDDING, IS_VALID_EMBEDDING

INDICATOR_TEXTS = """
SELECT 'economic_indicator' AS ref_type, indicator_code AS ref_id, concat_ws(chr(10),
    'Indicator: ' || coalesce(indicator_name, 'None'), 'Code: ' || indicator_code,
    'Category: ' || coalesce(nullif(category, ''), 'N/A'), 'Unit: ' || coalesce(nullif(unit, ''), 'N/A'),
    'Description: ' || nullif(description, '')) AS model_input
FROM indicator_catalog
"""

RENDERED_CHUNKS = """
SELECT 'report_chunk' AS ref_type, chunk_id AS ref_id, min(concat_ws(chr(10),
    'Document ID: ' || coalesce(doc_id, 'unknown'),
    concat('Chunk: ', coalesce(chunk_index::BIGINT, 0) + 1, '/', coalesce(total_chunks, 1)),
    concat('Content: ', text))) AS model_input
FROM {chunks}
WHERE chunk_id <> ''
GROUP BY chunk_id
"""
CHUNK_TEXTS = RENDERED_CHUNKS.format(chunks="bronze_chunks")

_ITEMS = f"({INDICATOR_TEXTS}) UNION ALL ({CHUNK_TEXTS})"
_PENDING = f"SELECT *, 768 AS dimensions FROM ({_ITEMS}) ANTI JOIN vector_store USING (ref_type, ref_id)"

PENDING_KEYS = f"SELECT ref_type, ref_id FROM ({_PENDING})"
PENDING_INDICATORS = f"FROM ({_PENDING}) WHERE ref_type = 'economic_indicator'"
PENDING_CHUNKS = f"FROM ({_PENDING}) WHERE ref_type = 'report_chunk'"

QUESTION_EMBEDDING_STATUS = """
SELECT DISTINCT query_id, coalesce(question <> '', false) AS embedded, CASE WHEN embedded THEN 768 END AS dimensions
FROM chat_log
"""

STALE_ITEMS = f"""
SELECT ref_type, ref_id, model_input, 'text-model-4' AS model, created_at
FROM ({_ITEMS}) JOIN vector_store USING (ref_type, ref_id)
WHERE (CASE WHEN json_valid(metadata) THEN metadata END ->> '$.source') IS DISTINCT FROM 'text-model-4'
"""

WRITTEN_VECTORS = f"""
SELECT ref_type, ref_id, w.embedding, w.metadata,
       CASE WHEN id IS NULL THEN min(produced_at) OVER (PARTITION BY ref_type, ref_id)
            ELSE created_at END AS created_at,
       write_id
FROM (FROM vector_writes WHERE ref_id <> '' AND {IS_VALID_EMBEDDING}) AS w LEFT JOIN vector_store USING (ref_type, ref_id)
QUALIFY row_number() OVER (PARTITION BY ref_type, ref_id ORDER BY produced_at DESC, write_id DESC) = 1
"""

UPSERTED_VECTORS = f"""
WITH written AS ({WRITTEN_VECTORS})
SELECT written.* EXCLUDE (write_id), CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM written LEFT JOIN vector_store USING (ref_type, ref_id)
UNION ALL
SELECT * EXCLUDE (id), 'kept' FROM vector_store ANTI JOIN written USING (ref_type, ref_id)
"""

PRUNED_VECTORS = """
SELECT ref_type, ref_id, created_at,
       CASE ref_type WHEN 'economic_indicator' THEN NOT EXISTS (FROM indicator_catalog WHERE indicator_code = ref_id)
                     WHEN 'report_chunk' THEN NOT EXISTS (FROM bronze_chunks WHERE chunk_id = ref_id)
                     ELSE false END AS removed
FROM vector_store
"""

CATEGORY_SPLITS = f"""
SELECT indicator_code,
       CASE WHEN coalesce(category, '') = '' THEN 'unlabelled' WHEN md5(indicator_code) < '4' THEN 'test'
            ELSE 'train' END AS split,
       category
FROM indicator_catalog JOIN vector_store ON ref_type = 'economic_indicator' AND ref_id = indicator_code
WHERE {IS_SEARCHABLE_EMBEDDING}
"""
