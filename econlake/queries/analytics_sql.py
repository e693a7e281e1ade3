"""DuckDB reference SQL for the analytics queries."""

from econlake.queries.common_sql import COUNTRIES, FACTS

_NON_NULL_FACTS = f"SELECT country_code, indicator_code, year, value FROM ({FACTS}) WHERE value IS NOT NULL"

BLOC_MATRIX = f"""
WITH bloc AS (SELECT country_code FROM ({COUNTRIES}) WHERE is_asean), facts AS ({FACTS})
SELECT indicator_code, year, list(country_code ORDER BY country_code) AS country_codes,
       list(value ORDER BY country_code) AS cells, count(value)::INT AS filled
FROM (FROM (SELECT DISTINCT indicator_code, year FROM facts JOIN bloc USING (country_code)), bloc)
LEFT JOIN facts USING (country_code, indicator_code, year)
GROUP BY indicator_code, year
"""

SNAPSHOTS = f"""
SELECT country_code, year, c.country_name, region, income_group,
       max(value) FILTER (indicator_code = 'GVO') AS gvo, max(value) FILTER (indicator_code = 'HPL') AS hpl,
       max(value) FILTER (indicator_code = 'RSP') AS rsp, max(value) FILTER (indicator_code = 'JLR') AS jlr,
       max(value) FILTER (indicator_code = 'NTG') AS ntg, max(value) FILTER (indicator_code = 'PDS') AS pds,
       count(value) AS indicators_reported
FROM ({FACTS}) JOIN country_catalog AS c USING (country_code)
GROUP BY ALL
"""

COUNTRY_RANKS = f"""
SELECT indicator_code, year, country_code, value,
       rank() OVER (PARTITION BY indicator_code, year ORDER BY value DESC)::INT AS rank,
       count(*) OVER peers::INT AS countries, median(value) OVER peers AS median_value,
       max(CASE WHEN country_code = focus THEN value END) OVER peers AS primary_value
FROM ({_NON_NULL_FACTS}), (SELECT min(country_code) AS focus FROM ({COUNTRIES}) WHERE is_primary)
WINDOW peers AS (PARTITION BY indicator_code, year)
"""

ROLLUP = f"""
SELECT indicator_code, decade,
       ['region_income', 'region', 'income', 'all'][grouping(region, income_group) + 1] AS level,
       region, income_group, count(*) AS observations, count(DISTINCT country_code) AS countries,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, year // 10 * 10 AS decade FROM ({_NON_NULL_FACTS}) JOIN country_catalog USING (country_code))
GROUP BY indicator_code, decade, CUBE (region, income_group)
"""

CORRELATIONS = f"""
WITH reported AS ({_NON_NULL_FACTS})
SELECT h.indicator_code AS headline_code, o.indicator_code, count(*) AS pair_count,
       count(DISTINCT country_code) AS countries,
       CASE WHEN count(DISTINCT h.value) > 1 AND count(DISTINCT o.value) > 1 THEN corr(h.value, o.value) END
           AS correlation
FROM reported AS h JOIN reported AS o USING (country_code, year)
WHERE h.indicator_code IN ('GVO', 'HPL', 'RSP', 'JLR', 'NTG', 'PDS') AND o.indicator_code <> h.indicator_code
GROUP BY ALL
HAVING count(*) >= 3
"""

COVERAGE = f"""
SELECT country_code, indicator_code, fact_rows, reported_years, years[1] AS first_year, years[-1] AS last_year,
       last_value, last_year - first_year + 1 - reported_years AS missing_years,
       list_max(list_transform(years, lambda y, i: coalesce(years[i + 1] - y - 1, 0))) AS longest_gap
FROM (
    SELECT country_code, indicator_code, count(*)::INT AS fact_rows, count(value)::INT AS reported_years,
           list(year ORDER BY year) FILTER (value IS NOT NULL) AS years, arg_max(value, year) AS last_value
    FROM ({FACTS})
    GROUP BY ALL
)
"""

GROWTH = f"""
WITH facts AS ({FACTS})
SELECT f.country_code, f.indicator_code, f.year, f.value, f.value - p.value AS yearly_change,
       100 * yearly_change / nullif(abs(p.value), 0) AS growth_pct,
       (SELECT avg(value) FROM facts AS w
        WHERE (w.country_code, w.indicator_code) = (f.country_code, f.indicator_code)
          AND w.year BETWEEN f.year - 4 AND f.year) AS mean_5y
FROM facts AS f
LEFT JOIN facts AS p ON p.country_code = f.country_code AND p.indicator_code = f.indicator_code AND p.year = f.year - 1
"""

FILLED_SERIES = f"""
WITH reported AS ({_NON_NULL_FACTS}),
spans AS (
    SELECT country_code, indicator_code, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM reported GROUP BY country_code, indicator_code
)
SELECT s.*, CASE WHEN a.year = b.year THEN a.value
                 ELSE a.value + (b.value - a.value) * (s.year - a.year) / (b.year - a.year) END AS value,
       a.year <> b.year AS filled
FROM spans AS s
ASOF JOIN reported AS a ON a.country_code = s.country_code AND a.indicator_code = s.indicator_code AND s.year >= a.year
ASOF JOIN reported AS b ON b.country_code = s.country_code AND b.indicator_code = s.indicator_code AND s.year <= b.year
"""

FORECAST_TARGETS = f"""
SELECT country_code, indicator_code, max(year) AS test_year, list(value ORDER BY year)[-1] AS actual,
       list(value ORDER BY year)[-2] AS baseline
FROM ({_NON_NULL_FACTS})
GROUP BY ALL
HAVING count(*) >= 8
"""
