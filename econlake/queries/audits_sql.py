"""DuckDB reference SQL for the audit queries."""

from econlake.queries.common_sql import CATALOGUED_OBSERVATIONS, CLEANED, FACTS

NULL_VIOLATIONS = """
SELECT *, list_filter([
    CASE WHEN country_code IS NULL THEN 'country_code' END, CASE WHEN country_name IS NULL THEN 'country_name' END,
    CASE WHEN indicator_code IS NULL THEN 'indicator_code' END,
    CASE WHEN indicator_name IS NULL THEN 'indicator_name' END, CASE WHEN year IS NULL THEN 'year' END,
    CASE WHEN ingested_at IS NULL THEN 'ingested_at' END, CASE WHEN source IS NULL THEN 'source' END
], lambda name: name IS NOT NULL) AS null_columns
FROM bronze_observations
WHERE len(null_columns) > 0
"""

DUPLICATE_IDENTIFIERS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'country_catalog' AS table_name, 'country_code' AS column_name, country_code AS key_value
    FROM country_catalog
    UNION ALL SELECT 'indicator_catalog', 'indicator_code', indicator_code FROM indicator_catalog
    UNION ALL SELECT 'bronze_reports', 'doc_id', doc_id FROM bronze_reports
    UNION ALL SELECT 'bronze_chunks', 'chunk_id', chunk_id FROM bronze_chunks
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

DUPLICATE_FIGURES = f"""
SELECT country_code, indicator_code, year, count(*) AS row_count,
       count(DISTINCT value) + bool_or(value IS NULL)::INT AS distinct_values
FROM ({CLEANED})
GROUP BY ALL
HAVING count(*) > 1
"""

ORPHAN_KEYS = f"""
WITH cleaned AS ({CLEANED})
SELECT *, count(*) AS row_count FROM (
    SELECT 'bronze_observations' AS table_name, 'country_code' AS column_name, country_code AS key_value
    FROM cleaned ANTI JOIN country_catalog USING (country_code)
    UNION ALL SELECT 'bronze_observations', 'indicator_code', indicator_code
    FROM cleaned ANTI JOIN indicator_catalog USING (indicator_code)
    UNION ALL SELECT 'bronze_observations', 'year', year::VARCHAR FROM cleaned WHERE year NOT BETWEEN 1950 AND 2030
    UNION ALL SELECT 'bronze_chunks', 'doc_id', doc_id FROM bronze_chunks ANTI JOIN bronze_reports USING (doc_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
"""

RANGE_VIOLATIONS = f"""
SELECT country_code, indicator_code, year, rule, value, unit
FROM ({FACTS}) JOIN indicator_catalog USING (indicator_code),
     unnest(['percent_range', 'negative_count', 'future_year']) AS rules(rule)
WHERE CASE rule WHEN 'percent_range' THEN unit = '%' AND (value < 0 OR value > 100)
                WHEN 'negative_count' THEN unit = 'Count' AND value < 0
                ELSE year > year(ingested_at AT TIME ZONE 'UTC') END
"""

CHUNK_INTEGRITY = """
SELECT doc_id, stored_rows, expected_chunks, expected_chunks - present AS missing_chunks,
       stored_rows - present AS surplus_rows, bad_ids, bad_lengths,
       missing_chunks + surplus_rows + bad_ids + bad_lengths = 0 AS intact
FROM (
    SELECT doc_id, expected_chunks, count(*) AS stored_rows,
           count(DISTINCT chunk_index) FILTER (chunk_index >= 0 AND chunk_index < expected_chunks) AS present,
           count(*) FILTER ((chunk_index >= 0 AND chunk_id = printf('%s_%04d', doc_id, chunk_index)) IS NOT TRUE)
               AS bad_ids,
           count(*) FILTER ((char_count = length(text)) IS NOT TRUE) AS bad_lengths
    FROM (
        SELECT *, greatest(max(total_chunks) OVER (PARTITION BY doc_id), 0) AS expected_chunks
        FROM bronze_chunks WHERE doc_id IS NOT NULL
    )
    GROUP BY ALL
)
"""

REVISIONS = f"""
WITH loads AS (
    SELECT country_code, indicator_code, year, ingested_at, max(value) AS value FROM ({CLEANED}) GROUP BY ALL
),
marked AS (
    SELECT *, row_number() OVER in_time = 1 OR value IS DISTINCT FROM lag(value) OVER in_time AS begins
    FROM loads WINDOW in_time AS (PARTITION BY country_code, indicator_code, year ORDER BY ingested_at)
),
numbered AS (
    SELECT *,
           sum(begins::INT) OVER (PARTITION BY country_code, indicator_code, year ORDER BY ingested_at)::INT AS version
    FROM marked
)
SELECT country_code, indicator_code, year, version, value, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY country_code, indicator_code, year ORDER BY version) AS valid_to,
       count(*) AS loads
FROM numbered
GROUP BY country_code, indicator_code, year, version, value
"""

_BRONZE_AS_OF_2025 = "(FROM bronze_observations WHERE ingested_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')"

PAST_AND_PRESENT_FACTS = f"""
SELECT country_code, indicator_code, year, past.source IS NOT NULL AS known_then, past.value AS value_then,
       present.value AS value_now, known_then AND value_then IS DISTINCT FROM value_now AS revised
FROM ({FACTS}) AS present
LEFT JOIN ({CATALOGUED_OBSERVATIONS.format(bronze=_BRONZE_AS_OF_2025)}) AS past USING (country_code, indicator_code, year)
"""

RUN_LOG = f"""
SELECT run_month, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(DISTINCT (country_code, indicator_code)) AS series_count,
       count(DISTINCT (country_code, indicator_code, year)) AS key_count,
       count(*) FILTER (arrival = 1) AS new_keys, min(ingested_at) AS started_at, max(ingested_at) AS ended_at
FROM (
    SELECT *, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS run_month,
           row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY ingested_at) AS arrival
    FROM ({CLEANED})
)
GROUP BY run_month
"""

RECONCILIATION = f"""
SELECT country_code, sum(copies)::BIGINT AS bronze_rows, sum(copies - 1)::BIGINT AS superseded, count(*) AS silver_rows,
       count(*) FILTER (fate = 'country') AS unknown_country, count(*) FILTER (fate = 'indicator') AS unknown_indicator,
       count(*) FILTER (fate = 'year') AS outside_years, count(*) FILTER (fate IS NULL) AS fact_rows
FROM (
    SELECT *, CASE WHEN (country_code IN (SELECT country_code FROM country_catalog)) IS NOT TRUE THEN 'country'
                   WHEN (indicator_code IN (SELECT indicator_code FROM indicator_catalog)) IS NOT TRUE THEN 'indicator'
                   WHEN year NOT BETWEEN 1950 AND 2030 THEN 'year' END AS fate
    FROM (SELECT country_code, indicator_code, year, count(*) AS copies FROM ({CLEANED}) GROUP BY ALL)
)
GROUP BY country_code
"""

EXACT_DISTINCT_COUNTS = f"""
SELECT country_code, count(*) AS row_count, count(DISTINCT indicator_code) AS indicators,
       count(DISTINCT (indicator_code, year)) AS figures
FROM ({CLEANED})
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
GROUP BY country_code
"""

SORTED_VALUES = f"""
SELECT indicator_code, list(value ORDER BY value) AS sorted_values
FROM ({CLEANED})
WHERE indicator_code IS NOT NULL AND value IS NOT NULL
GROUP BY indicator_code
"""
