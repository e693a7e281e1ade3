"""DuckDB SQL for the expected contents of the streaming jobs' output tables once all input has been processed."""

from econlake.queries.common_sql import IS_CATALOGUED, CLEANED, FACTS, SILVER
from econlake.queries.questions_sql import CITATIONS, GROUNDED_QUESTIONS

STORED_SILVER = f"SELECT * EXCLUDE (ingested_at), ingested_at FROM ({SILVER})"

NAMED_LATEST_VALUES = f"""
SELECT country_code, c.country_name, indicator_code, i.indicator_name, year, value, source
FROM ({FACTS}) JOIN country_catalog AS c USING (country_code) JOIN indicator_catalog AS i USING (indicator_code)
QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
"""

HOURLY_LOADS = f"""
SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, source,
       count(*) AS row_count, count(*) - count(value) AS null_values,
       count(*) - count(country_code || country_name || indicator_code || indicator_name) AS null_fields,
       count(*) FILTER (({IS_CATALOGUED}) IS NOT TRUE) AS unknown_codes,
       count(*) FILTER (year NOT BETWEEN 1950 AND 2030) AS outside_years
FROM ({CLEANED})
GROUP BY window_start, source
"""

ANSWERED_QUESTIONS = (
    f"SELECT query_id, asked_at, evidence_rows, sources FROM ({GROUNDED_QUESTIONS})"
)

DAILY_CITATIONS = f"""
SELECT (asked_at AT TIME ZONE 'UTC')::DATE AS asked_on, indicator_code, indicator_name, count(*) AS replies,
       max(asked_at) AS last_asked_at
FROM ({CITATIONS}) JOIN (SELECT DISTINCT query_id, asked_at FROM chat_log) USING (query_id)
WHERE known
GROUP BY ALL
"""
