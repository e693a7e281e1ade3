"""DuckDB SQL for the expected results of the corpus queries."""

from econlake.queries.common_sql import LATEST_REPORTS, REPORTS, STRIP_WHITESPACE
from econlake.queries.embeddings_sql import CHUNK_TEXTS, RENDERED_CHUNKS
from econlake.queries.ingestion_sql import INGESTED_REPORTS

_TEXTS = f"""
SELECT doc_id, r.txt_url,
       CASE WHEN coalesce(r.txt_url, '') = '' THEN 'no_url'
            WHEN body IS NOT NULL THEN 'ok'
            WHEN r.txt_url NOT IN (SELECT txt_url FROM report_texts) THEN 'not_fetched'
            WHEN r.txt_url IN (SELECT txt_url FROM report_texts WHERE status = 200) THEN 'blank'
            ELSE 'failed' END AS outcome,
       body AS text, length(body)::INT AS char_count
FROM ({{reports}}) AS r LEFT JOIN (
    FROM report_texts WHERE txt_url <> '' AND status = 200 AND {STRIP_WHITESPACE.format("body")} <> ''
    QUALIFY row_number() OVER (PARTITION BY txt_url ORDER BY fetched_at DESC, body DESC) = 1
) USING (txt_url)
"""

# The regex alternatives are tried in order, and each one matches greedily.
_CHUNK_WINDOW = r"""
CASE WHEN length(rest) <= 1500 THEN rest ELSE substr(rest, 1, 750) ||
    regexp_extract(substr(rest, 751, 750), '(?s)^(.*\n\n|.*\n|.*\. |.*! |.*\? |.*\.|.*!|.*\?|.*)') END
"""

_CHUNKS = f"""
WITH RECURSIVE windows AS (
    SELECT doc_id::VARCHAR AS doc_id, 0 AS step, {STRIP_WHITESPACE.format("text")} AS rest FROM ({{texts}})
    UNION ALL
    SELECT doc_id, step + 1, substr(rest, length({_CHUNK_WINDOW}) - 149) FROM windows WHERE length(rest) > 1500
),
kept AS (
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY step) - 1)::INT AS chunk_index,
           count(*) OVER (PARTITION BY doc_id)::INT AS total_chunks, text
    FROM (SELECT doc_id, step, {STRIP_WHITESPACE.format(_CHUNK_WINDOW)} AS text FROM windows)
    WHERE text <> ''
)
SELECT printf('%s_%04d', doc_id, chunk_index) AS chunk_id, *, length(text)::INT AS char_count FROM kept
"""

REPORT_TEXTS = _TEXTS.format(reports=REPORTS)
DOCUMENT_CHUNKS = _CHUNKS.format(texts="FROM documents")
REPORT_CHUNKS = (
    f"SELECT *, 'documents_api' AS source FROM ({_CHUNKS.format(texts=REPORT_TEXTS)})"
)

REPLACED_CHUNKS = f"""
WITH fresh AS ({REPORT_CHUNKS})
FROM fresh UNION ALL FROM bronze_chunks ANTI JOIN fresh USING (doc_id)
"""

CHUNK_REFRESH_CHANGES = f"""
SELECT ref_id AS chunk_id,
       CASE WHEN final.model_input IS NULL THEN 'removed' WHEN id IS NULL THEN 'added'
            WHEN final.model_input = former.model_input THEN 'kept' ELSE 'replaced' END AS action,
       final.model_input, CASE WHEN action <> 'removed' THEN 768 END AS dimensions
FROM ({RENDERED_CHUNKS.format(chunks=f"({REPLACED_CHUNKS})")}) AS final
FULL JOIN (FROM vector_store WHERE ref_type = 'report_chunk') USING (ref_id)
LEFT JOIN ({CHUNK_TEXTS}) AS former USING (ref_id)
"""

INDEXED_REPORTS = f"""
WITH listed AS ({LATEST_REPORTS.format(bronze=f"({INGESTED_REPORTS})")})
SELECT doc_id, title, count(chunk_id)::INT AS chunk_count, coalesce(sum(char_count), 0)::BIGINT AS chunk_chars,
       (count(chunk_id) - count(ref_id))::INT AS vectors_added
FROM listed
LEFT JOIN ({_CHUNKS.format(texts=_TEXTS.format(reports="FROM listed"))}) USING (doc_id)
LEFT JOIN vector_store ON ref_type = 'report_chunk' AND ref_id = chunk_id
GROUP BY doc_id, title
"""

DELETED_ROWS = f"""
WITH gone AS (
    SELECT txt_url FROM (FROM report_texts QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY txt_url))
    WHERE txt_url <> '' GROUP BY ALL HAVING bool_and(coalesce(status, 0) IN (404, 410))
),
owned AS (
    SELECT doc_id, coalesce(txt_url IN (FROM gone), false) AS withdrawn, bronze_rows AS metadata,
           (SELECT count(*) FROM bronze_chunks WHERE doc_id = r.doc_id) AS chunks,
           (SELECT count(*) FROM vector_store
            WHERE ref_type = 'report_chunk' AND starts_with(ref_id, r.doc_id)
              AND regexp_full_match(substr(ref_id, length(r.doc_id) + 1), '_[0-9][0-9][0-9][0-9]+')) AS vectors
    FROM ({REPORTS}) AS r
)
SELECT doc_id, withdrawn, metadata * withdrawn::INT AS metadata_removed, chunks * withdrawn::INT AS chunks_removed,
       vectors * withdrawn::INT AS vectors_removed, (metadata + chunks + vectors) * (NOT withdrawn)::INT AS rows_left
FROM owned
"""

ENRICHED_CHUNKS = f"""
SELECT chunk_id, doc_id, chunk_index, text, bronze_rows IS NOT NULL AS has_report,
       title, doc_type, display_date, countries, pdf_url
FROM bronze_chunks LEFT JOIN ({REPORTS}) USING (doc_id)
"""

TOPIC_TRENDS = f"""
WITH by_country AS (
    SELECT *, count(*) OVER (PARTITION BY country, year) AS total
    FROM (SELECT unnest(list_distinct(countries)) AS country, year(published_on)::INT AS year, topics FROM ({REPORTS}))
    WHERE country <> '' AND year IS NOT NULL
)
SELECT country, year, topic, count(*) AS reports, count(*) / max(total) AS share
FROM (SELECT *, unnest(list_distinct(topics)) AS topic FROM by_country)
WHERE topic <> ''
GROUP BY ALL
"""
