"""DuckDB reference SQL for the warehouse queries."""

from econlake.queries.common_sql import (
    IS_CATALOGUED,
    CATALOGUED_OBSERVATIONS,
    CLEANED,
    COUNTRIES,
    FACTS,
    LATEST_OBSERVATIONS,
    SILVER,
)
from econlake.queries.ingestion_sql import INGESTED_OBSERVATIONS

SILVER_VIEW = f"SELECT * EXCLUDE (ingested_at) FROM ({SILVER})"
INDICATORS = "SELECT md5(indicator_code) AS indicator_key, * FROM indicator_catalog"

_KEYS = "md5(indicator_code) AS indicator_key, md5(country_code) AS country_key, md5(year::VARCHAR) AS date_key"
_CALENDAR = (
    "SELECT md5(range::VARCHAR) AS date_key, range::INT AS year FROM range(1950, 2031)"
)

KEYED_FACTS = f"SELECT {_KEYS}, value, source FROM ({FACTS})"

FACTS_PER_YEAR = f"""
SELECT date_key, year, year // 10 * 10 AS decade, CASE WHEN year < 2000 THEN 20 ELSE 21 END AS century,
       make_date(year, 1, 1) AS period_start, make_date(year, 12, 31) AS period_end, count(country_code) AS fact_rows
FROM ({_CALENDAR}) LEFT JOIN ({FACTS}) USING (year)
GROUP BY date_key, year
"""

LATEST_VALUES = f"""
SELECT {_KEYS}, year, value, source FROM ({FACTS})
QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
"""

_CHECK_TEMPLATES = {
    "not_null": "SELECT 1 FROM {table} WHERE {columns} IS NULL",
    "unique": "SELECT 1 FROM {table} WHERE {columns} IS NOT NULL GROUP BY {columns} HAVING count(*) > 1",
    "unique_combination": "SELECT 1 FROM {table} GROUP BY {columns} HAVING count(*) > 1",
    "relationships": "SELECT 1 FROM {table} ANTI JOIN {parent} USING ({columns}) WHERE {columns} IS NOT NULL",
}
_PARENT_TABLES = {
    "indicator_key": "dim_indicators",
    "country_key": "dim_countries",
    "date_key": "dim_dates",
}
_QUALITY_CHECKS = [
    (
        "silver_observations",
        "not_null",
        "country_code country_name indicator_code indicator_name year source",
    ),
    ("silver_observations", "unique_combination", "country_code,indicator_code,year"),
    ("dim_countries", "not_null unique", "country_key country_code"),
    ("dim_indicators", "not_null unique", "indicator_key indicator_code"),
    ("dim_dates", "not_null unique", "date_key year"),
    (
        "fact_economic_indicators",
        "not_null",
        "indicator_key country_key date_key source",
    ),
    ("fact_economic_indicators", "relationships", "indicator_key country_key date_key"),
    (
        "fact_economic_indicators",
        "unique_combination",
        "indicator_key,country_key,date_key,source",
    ),
]
_CHECK_RESULTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{columns}' AS column_names, count(*) AS failures "
    f"FROM ({_CHECK_TEMPLATES[check].format(table=table, columns=columns, parent=_PARENT_TABLES.get(columns))})"
    for table, checks, column_groups in _QUALITY_CHECKS
    for check in checks.split()
    for columns in column_groups.split()
)

_WITH_WAREHOUSE = f"""
WITH silver_observations AS ({LATEST_OBSERVATIONS.format(bronze="bronze")}),
dim_countries AS ({COUNTRIES}),
dim_indicators AS ({INDICATORS}),
dim_dates AS ({_CALENDAR}),
fact_economic_indicators AS (SELECT {_KEYS}, source FROM ({CATALOGUED_OBSERVATIONS.format(bronze="bronze")})),
tests AS ({_CHECK_RESULTS}),
verdict AS (SELECT count(*)::INT AS failed_checks FROM tests WHERE failures > 0),
gold AS (
    SELECT 'dim_countries' AS table_name, count(*) AS row_count FROM dim_countries
    UNION ALL SELECT 'dim_indicators', count(*) FROM dim_indicators
    UNION ALL SELECT 'dim_dates', count(*) FROM dim_dates
    UNION ALL SELECT 'fact_economic_indicators', count(*) FROM fact_economic_indicators
)
"""
_WITH_WAREHOUSE_FROM_BRONZE = _WITH_WAREHOUSE.replace(
    "WITH", "WITH bronze AS (FROM bronze_observations),", 1
)
_WITH_WAREHOUSE_FROM_PAGES = _WITH_WAREHOUSE.replace(
    "WITH", f"WITH bronze AS ({INGESTED_OBSERVATIONS}),", 1
)

QUALITY_REPORT = (
    f"{_WITH_WAREHOUSE_FROM_BRONZE} SELECT *, failures = 0 AS passed FROM tests"
)
EXPORTED_ROWS = (
    f"{_WITH_WAREHOUSE_FROM_BRONZE} SELECT *, row_count = 0 AS skipped FROM gold"
)

PUBLISHED_ROWS = f"""
{_WITH_WAREHOUSE_FROM_BRONZE}
SELECT table_name, row_count AS built_rows, failed_checks, failed_checks = 0 AS published,
       CASE WHEN published THEN row_count ELSE 0 END AS served_rows
FROM gold, verdict
"""

REFRESHED_ROWS = f"""
{_WITH_WAREHOUSE_FROM_PAGES}
SELECT table_name, row_count, row_count * is_served * (failed_checks = 0)::INT AS served_rows,
       failed_checks = 0 AS checks_passed
FROM verdict, (
    SELECT *, 1 AS is_served FROM gold
    UNION ALL SELECT 'bronze_observations', count(*), NULL FROM bronze
    UNION ALL SELECT 'silver_observations', count(*), NULL FROM silver_observations
    UNION ALL SELECT 'vector_store', count(*), NULL FROM (
        SELECT ref_type, ref_id FROM vector_store
        UNION SELECT 'economic_indicator', indicator_code FROM indicator_catalog, verdict WHERE failed_checks = 0
    )
)
"""

REFRESHED_FACTS = f"""
SELECT country_code, indicator_code, year, value, source, 1::BIGINT AS indicator_vectors
FROM ({CATALOGUED_OBSERVATIONS.format(bronze=f"({INGESTED_OBSERVATIONS})")})
"""

_BRONZE_WITH_BATCH = f"(FROM bronze_observations UNION ALL ({INGESTED_OBSERVATIONS}))"

MERGED_SILVER = f"""
SELECT merged.country_code, merged.indicator_code, merged.year, merged.value, merged.source, merged.ingested_at,
       CASE WHEN former.year IS NULL THEN 'inserted'
            WHEN merged.value IS DISTINCT FROM former.value THEN 'revised' ELSE 'unchanged' END AS action
FROM ({LATEST_OBSERVATIONS.format(bronze=_BRONZE_WITH_BATCH)}) AS merged
LEFT JOIN ({SILVER}) AS former
    ON merged.country_code IS NOT DISTINCT FROM former.country_code
    AND merged.indicator_code IS NOT DISTINCT FROM former.indicator_code AND merged.year = former.year
"""

CHANGED_FACTS = f"""
SELECT country_code, indicator_code, year,
       CASE WHEN former.ingested_at IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       former.value AS old_value, former.source AS old_source, rebuilt.value, rebuilt.source, is_latest
FROM (
    SELECT *, year = max(year) OVER (PARTITION BY country_code, indicator_code) AS is_latest
    FROM ({CATALOGUED_OBSERVATIONS.format(bronze=_BRONZE_WITH_BATCH)})
) AS rebuilt
LEFT JOIN ({FACTS}) AS former USING (country_code, indicator_code, year)
WHERE action = 'inserted' OR rebuilt.value IS DISTINCT FROM former.value OR rebuilt.source <> former.source
"""

SOURCE_FACTS = f"""
SELECT {_KEYS}, own.source AS source_system,
       make_date(year, 1, 1) AS period_start, make_date(year, 12, 31) AS period_end,
       own.value, own.ingested_at, own.source = fact.source AS in_star
FROM (FROM ({CLEANED}) WHERE {IS_CATALOGUED}) AS own JOIN ({FACTS}) AS fact USING (country_code, indicator_code, year)
QUALIFY row_number() OVER (
    PARTITION BY country_code, indicator_code, year, own.source
    ORDER BY own.ingested_at DESC, own.value DESC NULLS LAST) = 1
"""
