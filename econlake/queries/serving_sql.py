"""DuckDB SQL for the expected results of the serving queries."""

from econlake.queries.common_sql import COUNTRIES, FACTS
from econlake.queries.search_sql import CONTAINS
from econlake.queries.warehouse_sql import SOURCE_FACTS

TIMESERIES = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY indicator_code, year)::INT AS position,
       country_code, indicator_code, year, value, source
FROM serving_requests JOIN ({FACTS}) ON country_code = code AND list_contains(indicator_codes, indicator_code)
WHERE endpoint = 'timeseries' AND length(code) = 3 AND (coalesce(len(years), 0) = 0 OR list_contains(years, year))
"""

_PAGINATED = """
SELECT *, coalesce(page_size, 20) AS size, (coalesce(page, 1)::BIGINT - 1) * size AS skipped
FROM {0}
WHERE coalesce(page, 1) >= 1 AND size BETWEEN 1 AND 100
"""
_PAGINATED_REQUESTS = _PAGINATED.format("serving_requests")

TIMESERIES_PAGES = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY country_code, indicator_code, year) AS position,
       count(*) OVER (PARTITION BY request_id) AS total, country_code, indicator_code, year, value, source
FROM (SELECT *, unnest(list_distinct(indicator_codes)) AS indicator_code FROM ({_PAGINATED_REQUESTS}))
JOIN ({FACTS}) USING (indicator_code)
WHERE endpoint = 'range' AND code IN ('all', country_code)
  AND year BETWEEN coalesce(start_year, year) AND coalesce(end_year, year)
QUALIFY position > skipped AND position <= skipped + size
"""

SOURCE_PAGES = f"""
WITH requests AS ({_PAGINATED.format("range_requests")}),
figures AS (
    SELECT country_code, indicator_code, year(period_start)::INT AS year, f.source_system, value
    FROM ({SOURCE_FACTS}) AS f
    JOIN country_catalog ON md5(country_code) = country_key
    JOIN indicator_catalog ON md5(indicator_code) = indicator_key
),
matches AS MATERIALIZED (
    SELECT request_id, f.*, row_number() OVER (
        PARTITION BY request_id ORDER BY country_code, indicator_code, year, f.source_system) AS place
    FROM (SELECT *, unnest(list_distinct(indicator_codes)) AS indicator_code FROM requests) AS r
    JOIN figures AS f USING (indicator_code)
    WHERE code IN ('all', country_code) AND coalesce(r.source_system, '') IN ('', f.source_system)
      AND year BETWEEN coalesce(start_year, year) AND coalesce(end_year, year)
)
SELECT r.request_id, coalesce(place, 0) AS position,
       (SELECT count(*) FROM matches WHERE request_id = r.request_id) AS total, m.* EXCLUDE (request_id, place)
FROM requests AS r LEFT JOIN matches AS m ON m.request_id = r.request_id AND place > skipped AND place <= skipped + size
"""

COUNTRY_LOOKUPS = f"""
SELECT request_id, c.country_code IS NOT NULL AS found, c.* EXCLUDE (country_key)
FROM serving_requests LEFT JOIN ({COUNTRIES}) AS c ON country_code = code
WHERE endpoint = 'country'
"""

INDICATOR_LOOKUPS = """
SELECT request_id, i.indicator_code IS NOT NULL AS found, i.* EXCLUDE (source_system, frequency)
FROM serving_requests LEFT JOIN indicator_catalog AS i ON indicator_code = code
WHERE endpoint = 'indicator'
"""

_LISTINGS = f"""
WITH requests AS (FROM ({_PAGINATED_REQUESTS}) WHERE endpoint = '{{endpoint}}'),
matches AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {{code}}) AS position, c.*
    FROM requests AS r JOIN ({{catalog}}) AS c ON {{condition}}
)
SELECT r.request_id, coalesce(position, 0) AS position,
       (SELECT count(*) FROM matches WHERE request_id = r.request_id) AS total, m.* EXCLUDE (request_id, position)
FROM requests AS r
LEFT JOIN matches AS m ON m.request_id = r.request_id AND position > skipped AND position <= skipped + size
"""
_FILTER = "(coalesce(r.{0}, '') = '' OR r.{0} = c.{0})"

COUNTRY_PAGES = _LISTINGS.format(
    endpoint="countries",
    code="country_code",
    catalog=f"SELECT * EXCLUDE (country_key) FROM ({COUNTRIES})",
    condition=f"{_FILTER.format('region')} AND {_FILTER.format('income_group')}",
)

INDICATOR_PAGES = _LISTINGS.format(
    endpoint="catalog",
    code="indicator_code",
    catalog="SELECT * EXCLUDE (source_system, frequency) FROM indicator_catalog",
    condition=_FILTER.format("category"),
)

CATALOG_PAGES = f"""
WITH listed AS (
    SELECT query_id, indicator_code, a.value AS category, b.value AS source_system, c.value AS frequency
    FROM search_requests JOIN indicator_catalog AS item ON coalesce(q, '') = '' OR {CONTAINS.format("lower(q)")},
         unnest(list_distinct([item.category, ''])) AS a(value),
         unnest(list_distinct([item.source_system, ''])) AS b(value),
         unnest(list_distinct([item.frequency, ''])) AS c(value)
)
SELECT query_id, category, source_system, frequency, page, total,
       list(indicator_code ORDER BY indicator_code) AS indicator_codes
FROM (
    SELECT *, count(*) OVER setting AS total,
           ((row_number() OVER (setting ORDER BY indicator_code) + 19) // 20)::INT AS page
    FROM listed WINDOW setting AS (PARTITION BY query_id, category, source_system, frequency)
)
GROUP BY ALL
UNION ALL SELECT query_id, '', '', '', 1, 0, [] FROM search_requests ANTI JOIN listed USING (query_id)
"""
