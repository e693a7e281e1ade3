"""DuckDB SQL for the expected results of the ingestion queries."""

from econlake.queries.common_sql import IS_CATALOGUED, CLEANED, STRIP_WHITESPACE

REQUEST_GRID = f"""
SELECT country_code, indicator_code, '/country/' || country_code || '/indicator/' || indicator_code AS path,
       max(ingested_at) AS last_ingested_at
FROM (SELECT country_code, indicator_code FROM country_catalog, indicator_catalog)
LEFT JOIN ({CLEANED}) USING (country_code, indicator_code)
GROUP BY country_code, indicator_code
"""

_LATEST_ATTEMPTS = """
SELECT fetch_id, page, attempt, fetched_at, status, CASE WHEN json_valid(body) THEN body END::JSON AS body
FROM source_pages
WHERE {wanted}
QUALIFY row_number() OVER (PARTITION BY fetch_id, page ORDER BY attempt DESC) = 1
"""

_SERIES_PAGES = f"""
SELECT *,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_error'
            WHEN json_array_length(body) = 2 AND json_type(body, '$[0]') = 'OBJECT'
                 AND json_type(body, '$[1]') IN ('ARRAY', 'NULL') THEN NULL
            ELSE 'bad_format' END AS fault,
       coalesce(try_cast(body ->> '$[0].pages' AS DOUBLE) > page, false) AS more,
       json_array_length(body, '$[1]') AS items
FROM ({_LATEST_ATTEMPTS.format(wanted="endpoint = 'series' AND {wanted}")})
"""

_LISTING_PAGES = f"""
SELECT *,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_error'
            WHEN json_type(body, '$.documents') IN ('OBJECT', 'NULL') THEN NULL
            ELSE 'bad_format' END AS fault,
       len(list_distinct(json_keys(body, '$.documents'))) AS items,
       coalesce(items > 0 AND page * 100.0 < try_cast(body ->> '$.total' AS DOUBLE), false) AS more
FROM ({_LATEST_ATTEMPTS.format(wanted="endpoint = 'reports' AND {wanted}")})
"""

_REACHABLE_PAGES = """
WITH RECURSIVE inspected AS ({pages}),
walk AS (
    SELECT DISTINCT fetch_id, 1 AS page FROM inspected
    UNION ALL
    SELECT fetch_id, page + 1 FROM walk JOIN inspected USING (fetch_id, page) WHERE fault IS NULL AND more
)
SELECT * REPLACE (CASE WHEN attempt IS NULL THEN 'missing_page' ELSE fault END AS fault)
FROM walk LEFT JOIN inspected USING (fetch_id, page)
"""

_OUTCOMES = f"""
SELECT fetch_id, coalesce(max(fault), 'ok') AS outcome, max(page) FILTER (fault IS NOT NULL) AS failed_page,
       (count(*) - count(fault))::INT AS pages_read, coalesce(sum(attempt - 1), 0)::BIGINT AS retries,
       CASE WHEN count(fault) = 0 THEN coalesce(sum(items), 0) ELSE 0 END::BIGINT AS record_count
FROM ({_REACHABLE_PAGES})
GROUP BY fetch_id
"""

_COMPLETE_PAGES = f"SELECT * FROM ({_REACHABLE_PAGES}) QUALIFY count(fault) OVER (PARTITION BY fetch_id) = 0"

_RECORDS = """
SELECT fetch_id, page, (generate_subscripts(records, 1) - 1)::INT AS record_index,
       coalesce(unnest(records)::VARCHAR, 'null') AS record, fetched_at
FROM (SELECT *, json_extract(body, '$[1][*]') AS records FROM ({pages}) WHERE fault IS NULL)
"""

SERIES_FETCH_OUTCOMES = _OUTCOMES.format(pages=_SERIES_PAGES.format(wanted="true"))
REPORT_FETCH_OUTCOMES = _OUTCOMES.format(pages=_LISTING_PAGES.format(wanted="true"))
RAW_RECORDS = _RECORDS.format(
    pages=_COMPLETE_PAGES.format(pages=_SERIES_PAGES.format(wanted=IS_CATALOGUED))
)

FAILED_SERIES = f"""
SELECT country_code, indicator_code, '/country/' || country_code || '/indicator/' || indicator_code AS path,
       fetch_id, outcome AS reason, failed_page, fetched_at AS tried_at
FROM source_pages JOIN ({_OUTCOMES.format(pages=_SERIES_PAGES.format(wanted=IS_CATALOGUED))}) USING (fetch_id)
WHERE endpoint = 'series' AND {IS_CATALOGUED}
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
    AND outcome <> 'ok'
"""

MISSING_KEYS = f"""
SELECT fetch_id, page, record_index, len(missing_keys) = 0 AS is_valid, missing_keys
FROM (
    SELECT *, list_filter(['countryiso3code', 'country', 'indicator', 'date', 'value'],
                          lambda k: NOT list_contains(json_keys(record), k)) AS missing_keys
    FROM ({_RECORDS.format(pages=_SERIES_PAGES.format(wanted="true"))})
)
"""

_VALIDATED_RECORDS = f"""
SELECT *, CASE WHEN json_type(record) <> 'OBJECT' THEN 'not_object'
               WHEN NOT regexp_full_match(coalesce(record ->> 'date', ''), '[0-9]{{1,4}}') THEN 'bad_date'
               WHEN (record ->> 'value') IS NULL OR isfinite(try_cast(record ->> 'value' AS DOUBLE)) THEN NULL
               ELSE 'bad_value' END AS reason
FROM ({RAW_RECORDS})
"""

REJECTED_RECORDS = f"SELECT fetch_id, page, record_index, reason, record FROM ({_VALIDATED_RECORDS}) WHERE reason <> ''"

OBSERVATIONS_WITH_POSITION = f"""
SELECT fetch_id, page, record_index,
       coalesce(record ->> '$.countryiso3code', '') AS country_code,
       coalesce(record ->> '$.country.value', '') AS country_name,
       coalesce(record ->> '$.indicator.id', '') AS indicator_code,
       coalesce(record ->> '$.indicator.value', '') AS indicator_name,
       try_cast(record ->> 'date' AS INT) AS year, try_cast(record ->> 'value' AS DOUBLE) AS value,
       fetched_at AS ingested_at, 'indicator_api' AS source
FROM ({_VALIDATED_RECORDS})
WHERE reason IS NULL
"""

INGESTED_OBSERVATIONS = f"SELECT * EXCLUDE (fetch_id, page, record_index) FROM ({OBSERVATIONS_WITH_POSITION})"

_CATALOGUED_LISTINGS = _LISTING_PAGES.format(
    wanted="country_code IN (SELECT country_code FROM country_catalog)"
)

_ENTRIES = f"""
SELECT fetch_id, page, member.key AS entry_key, member.type = 'OBJECT' AS is_object,
       member.value ->> '$.id' AS doc_id, coalesce(member.value::VARCHAR, 'null') AS entry, fetched_at
FROM ({_COMPLETE_PAGES.format(pages=_CATALOGUED_LISTINGS)}), json_each(body, '$.documents') AS member
WHERE items > 0
QUALIFY row_number() OVER (PARTITION BY fetch_id, page, member.key ORDER BY member.id DESC) = 1
"""

REPORT_ENTRIES = f"SELECT * EXCLUDE (fetched_at) FROM ({_ENTRIES})"

INGESTED_REPORTS = f"""
WITH entries AS ({_ENTRIES}),
titles AS (
    SELECT fetch_id, page, entry_key,
           CASE member.type WHEN 'VARCHAR' THEN member.value ->> '$' ELSE member.value ->> '$.docna' END AS title
    FROM entries, json_each(entry, '$.docna') AS member
    WHERE json_type(entry, '$.docna') = 'OBJECT' AND title <> ''
    QUALIFY row_number() OVER (
        PARTITION BY fetch_id, page, entry_key
        ORDER BY CASE WHEN regexp_full_match(member.key, '[0-9]+') THEN member.key::HUGEINT ELSE 0 END, member.id) = 1
)
SELECT coalesce(doc_id, '') AS doc_id, coalesce(title, entry ->> 'display_title', '') AS title,
       coalesce(entry ->> 'abstract', '') AS abstract, entry ->> 'docdt' AS display_date,
       coalesce(entry ->> 'docty', '') AS doc_type, coalesce(entry ->> 'pdfurl', '') AS pdf_url,
       coalesce(entry ->> 'txturl', '') AS txt_url,
       list_filter([entry ->> 'count'], lambda c: c <> '') AS countries,
       list_filter(list_transform(split(coalesce(entry ->> 'theme', ''), ','), lambda t: {STRIP_WHITESPACE.format("t")}),
                   lambda t: t <> '') AS topics,
       coalesce(entry ->> 'lang', '') AS language, fetched_at AS ingested_at, 'documents_api' AS source
FROM entries LEFT JOIN titles USING (fetch_id, page, entry_key)
WHERE is_object
"""

YEAR_PROFILE = """
SELECT year, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(DISTINCT country_code) AS country_spellings, min(value) AS min_value, max(value) AS max_value,
       max(ingested_at) AS last_ingested_at
FROM bronze_observations
GROUP BY year
"""
