"""DuckDB SQL for the inputs shared across queries."""

CLEAN_OBSERVATIONS = """
SELECT upper(trim(country_code, ' ')) AS country_code, trim(country_name, ' ') AS country_name,
       upper(trim(indicator_code, ' ')) AS indicator_code, trim(indicator_name, ' ') AS indicator_name,
       year, value, ingested_at, trim(source, ' ') AS source
FROM {bronze}
"""

LATEST_OBSERVATIONS = f"""
SELECT * FROM ({CLEAN_OBSERVATIONS})
QUALIFY row_number() OVER (
    PARTITION BY country_code, indicator_code, year
    ORDER BY ingested_at DESC, value DESC NULLS LAST, source NULLS LAST,
             country_name NULLS LAST, indicator_name NULLS LAST) = 1
"""

IS_CATALOGUED = """
country_code IN (SELECT country_code FROM country_catalog)
AND indicator_code IN (SELECT indicator_code FROM indicator_catalog)
"""

CATALOGUED_OBSERVATIONS = f"SELECT * FROM ({LATEST_OBSERVATIONS}) WHERE {IS_CATALOGUED} AND year BETWEEN 1950 AND 2030"

CLEANED = CLEAN_OBSERVATIONS.format(bronze="bronze_observations")
SILVER = LATEST_OBSERVATIONS.format(bronze="bronze_observations")
FACTS = CATALOGUED_OBSERVATIONS.format(bronze="bronze_observations")

_PARSE_BOOLEAN = """
CASE WHEN lower(trim({0}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
     WHEN lower(trim({0}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS {0}
"""

COUNTRIES = f"""
SELECT md5(country_code) AS country_key, country_code, country_name, region, income_group,
       {_PARSE_BOOLEAN.format("is_asean")}, {_PARSE_BOOLEAN.format("is_primary")}
FROM country_catalog
"""

LATEST_REPORTS = r"""
SELECT doc_id, title, abstract, display_date,
       CASE WHEN regexp_matches(display_date, '^\d\d\d\d-\d\d-\d\d') THEN try_cast(left(display_date, 10) AS DATE) END
           AS published_on,
       doc_type, pdf_url, txt_url, countries, topics, language, ingested_at,
       count(*) OVER (PARTITION BY doc_id) AS bronze_rows
FROM {bronze}
WHERE doc_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY doc_id
    ORDER BY ingested_at DESC, title NULLS FIRST, abstract NULLS FIRST, display_date NULLS FIRST,
             doc_type NULLS FIRST, pdf_url NULLS FIRST, txt_url NULLS FIRST, countries NULLS FIRST,
             topics NULLS FIRST, language NULLS FIRST) = 1
"""

REPORTS = LATEST_REPORTS.format(bronze="bronze_reports")

STRIP_WHITESPACE = r"regexp_replace({0}, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')"

IS_VALID_EMBEDDING = "coalesce(len(embedding) = 768 AND len(list_filter(embedding, lambda x: isfinite(x))) = 768, false)"
IS_SEARCHABLE_EMBEDDING = (
    f"{IS_VALID_EMBEDDING} AND len(list_filter(embedding, lambda x: x <> 0)) > 0"
)
