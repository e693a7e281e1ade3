"""DuckDB SQL for the expected results of the search queries, computed by brute force."""

from econlake.queries.common_sql import REPORTS, IS_SEARCHABLE_EMBEDDING
from econlake.queries.corpus_sql import REPLACED_CHUNKS
from econlake.queries.embeddings_sql import UPSERTED_VECTORS

VALID_SEARCHES = """
SELECT * REPLACE (coalesce(max_hits, 10) AS max_hits) FROM search_requests
WHERE length(q) BETWEEN 1 AND 500 AND coalesce(max_hits, 10) BETWEEN 1 AND 50
"""

CONTAINS = "(lower(indicator_name) LIKE '%' || {0} || '%' OR lower(description) LIKE '%' || {0} || '%')"

SUBSTRING_HITS = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY indicator_code)::INT AS rank,
       indicator_code, indicator_name, description, category
FROM ({VALID_SEARCHES}) JOIN indicator_catalog ON {CONTAINS.format("lower(q)")}
QUALIFY rank <= 50
"""

COUNTED_SUBSTRING_HITS = f"""
SELECT query_id, count(indicator_code) OVER (PARTITION BY query_id ORDER BY indicator_code)::INT AS rank,
       count(indicator_code) OVER (PARTITION BY query_id) AS total, indicator_code
FROM ({VALID_SEARCHES}) LEFT JOIN indicator_catalog ON {CONTAINS.format("lower(q)")}
QUALIFY rank <= 50
"""

_TEXT_SETS = "SELECT chunk_id, list_sort(list_distinct(list(text))) AS texts FROM {0} WHERE chunk_id <> '' GROUP BY ALL"

CHANGED_CHUNK_HITS = f"""
WITH final AS MATERIALIZED ({REPLACED_CHUNKS}),
matches AS (
    SELECT DISTINCT query_id, chunk_id
    FROM ({VALID_SEARCHES}) JOIN (SELECT chunk_id, lower(text) AS text FROM final) ON text LIKE '%' || lower(q) || '%'
),
changes AS (
    SELECT chunk_id,
           CASE WHEN was.texts IS NULL THEN 'inserted' WHEN was.texts = now.texts THEN 'kept'
                ELSE 'edited' END AS change
    FROM ({_TEXT_SETS.format("final")}) AS now LEFT JOIN ({_TEXT_SETS.format("bronze_chunks")}) AS was USING (chunk_id)
)
SELECT query_id, count(chunk_id) OVER (PARTITION BY query_id ORDER BY chunk_id)::INT AS rank,
       count(chunk_id) OVER (PARTITION BY query_id) AS total, chunk_id, change
FROM ({VALID_SEARCHES}) LEFT JOIN (FROM matches JOIN changes USING (chunk_id)) USING (query_id)
QUALIFY rank <= 50
"""

_TERMS = r"regexp_extract_all(lower({0}), '[\pL\p{{Nd}}]+')"

TERM_HITS = f"""
SELECT query_id, hit_type, row_number() OVER (PARTITION BY query_id, hit_type ORDER BY score DESC, hit_id)::INT AS rank,
       hit_id, score
FROM (
    SELECT *, len(list_filter(terms, lambda term: list_contains(wanted, term))) AS score
    FROM (SELECT query_id, max_hits, {_TERMS.format("q")} AS wanted FROM ({VALID_SEARCHES})), (
        SELECT 'indicator' AS hit_type, indicator_code AS hit_id,
               {_TERMS.format("concat_ws(' ', indicator_name, description)")} AS terms
        FROM indicator_catalog
        UNION ALL SELECT 'document', doc_id, {_TERMS.format("concat_ws(' ', title, abstract)")} FROM ({REPORTS})
    )
    WHERE len(wanted) > 0 AND list_has_all(terms, wanted)
)
QUALIFY rank <= max_hits
"""

_VECTORS = f"SELECT ref_type, ref_id, embedding::DOUBLE[] AS vector FROM vector_store WHERE {IS_SEARCHABLE_EMBEDDING}"

SIMILARITIES = f"""
WITH asked AS MATERIALIZED (FROM ({VALID_SEARCHES}) WHERE {IS_SEARCHABLE_EMBEDDING}), stored AS MATERIALIZED ({_VECTORS})
SELECT query_id, max_hits, search_type, ref_type, ref_id,
       round(list_cosine_similarity(embedding::DOUBLE[], vector), 6) AS similarity
FROM asked, stored
"""

_RANK = "row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, ref_id)::INT AS rank"

NEAREST_INDICATORS = f"""
SELECT query_id, {_RANK}, indicator_code, indicator_name, category, similarity
FROM ({SIMILARITIES}) JOIN indicator_catalog ON ref_type = 'economic_indicator' AND ref_id = indicator_code
QUALIFY rank <= max_hits
"""

NEAREST_CODES = (
    f"SELECT query_id, rank, indicator_code, similarity FROM ({NEAREST_INDICATORS})"
)

NEAREST_CHUNKS = f"""
SELECT query_id, {_RANK}, ref_id AS chunk_id, similarity FROM ({SIMILARITIES}) WHERE ref_type = 'report_chunk'
QUALIFY rank <= max_hits
"""

HYBRID_HITS = f"""
WITH semantic AS (FROM ({NEAREST_INDICATORS}) WHERE rank <= 10),
listed AS (
    SELECT *, 'semantic' AS source FROM semantic
    UNION ALL BY NAME
    SELECT *, 'lexical' AS source FROM ({SUBSTRING_HITS}) ANTI JOIN semantic USING (query_id, indicator_code)
)
SELECT query_id, place AS rank, indicator_code, indicator_name, category, description, similarity, source
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY source DESC, rank)::INT AS place FROM listed)
JOIN ({VALID_SEARCHES}) USING (query_id)
WHERE {IS_SEARCHABLE_EMBEDDING} AND place <= max_hits
"""

UNIFIED_HITS = f"""
WITH scored AS ({SIMILARITIES})
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, hit_type, hit_id)::INT AS rank,
       hit_type, hit_id, title, similarity
FROM (
    SELECT query_id, max_hits, 'indicator' AS hit_type, ref_id AS hit_id, indicator_name AS title, similarity
    FROM scored JOIN indicator_catalog ON ref_type = 'economic_indicator' AND ref_id = indicator_code
    WHERE search_type IS NULL OR search_type IN ('all', 'indicators')
    UNION ALL
    SELECT query_id, max_hits, 'document', doc_id, title, max(similarity)
    FROM scored JOIN bronze_chunks ON ref_type = 'report_chunk' AND ref_id = chunk_id JOIN ({REPORTS}) USING (doc_id)
    WHERE search_type IS NULL OR search_type IN ('all', 'documents')
    GROUP BY ALL
)
QUALIFY rank <= max_hits
"""

INDICATOR_VECTORS = f"""
SELECT ref_id, vector FROM ({_VECTORS})
WHERE ref_type = 'economic_indicator' AND ref_id IN (SELECT indicator_code FROM indicator_catalog)
"""

CHUNK_VECTORS = (
    f"SELECT ref_id, vector FROM ({_VECTORS}) WHERE ref_type = 'report_chunk'"
)

REPORT_VECTORS = f"""
SELECT doc_id AS ref_id, list(mean ORDER BY place) AS vector FROM (
    SELECT doc_id, place, avg(component / length) AS mean FROM (
        SELECT doc_id, length, unnest(vector) AS component, generate_subscripts(vector, 1) AS place
        FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS length FROM ({CHUNK_VECTORS}))
        JOIN (SELECT DISTINCT doc_id, chunk_id FROM bronze_chunks WHERE doc_id <> '') ON ref_id = chunk_id
    )
    GROUP BY ALL
)
GROUP BY doc_id
HAVING max(abs(mean)) > 0
"""

INDEX_DIFFERENCES = f"""
WITH held AS (FROM vector_store WHERE {IS_SEARCHABLE_EMBEDDING}),
present AS (
    FROM ({UPSERTED_VECTORS})
    WHERE {IS_SEARCHABLE_EMBEDDING}
      AND CASE ref_type WHEN 'economic_indicator' THEN EXISTS (FROM indicator_catalog WHERE indicator_code = ref_id)
                        WHEN 'report_chunk' THEN EXISTS (FROM bronze_chunks WHERE chunk_id = ref_id) ELSE true END
)
SELECT ref_type, ref_id,
       CASE WHEN held.embedding IS NULL THEN 'added' WHEN present.embedding IS NULL THEN 'removed'
            WHEN held.embedding = present.embedding THEN 'kept' ELSE 'changed' END AS change,
       present.embedding IS NOT NULL AS indexed
FROM held FULL JOIN present USING (ref_type, ref_id)
"""
