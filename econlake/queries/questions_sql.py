"""DuckDB SQL for the expected results of the question-answering queries, excluding model-generated text."""

from econlake.queries.common_sql import FACTS, STRIP_WHITESPACE, IS_SEARCHABLE_EMBEDDING
from econlake.queries.corpus_sql import ENRICHED_CHUNKS
from econlake.queries.search_sql import (
    CONTAINS,
    HYBRID_HITS,
    SIMILARITIES,
    VALID_SEARCHES,
)

_DISTINCT_QUESTIONS = "SELECT DISTINCT * FROM chat_log"
_ORDERED_DISTINCT = "list_filter({0}, lambda item, i: list_position({0}, item) = i)"

_TAGGED = rf"""
SELECT *, list_filter({_ORDERED_DISTINCT.format("words")}, lambda w: regexp_full_match(w, '[A-Z][A-Z][A-Z]'))
              AS country_codes,
       list_sort(list_distinct(list_filter(words, lambda w: regexp_full_match(w, '(19|20)\d\d'))))::INT[] AS years
FROM (SELECT *, regexp_extract_all(coalesce({{text}}, ''), '[\pL\pN_]+') AS words FROM ({{rows}}))
"""

_QUESTIONS = f"""
SELECT *, lower({STRIP_WHITESPACE.format("question")}) AS normalized, channel = 'socket' AS on_socket,
       CASE WHEN on_socket THEN 5 ELSE coalesce(max_indicators, 5) END AS listed,
       CASE WHEN on_socket THEN 3 ELSE 5 END AS breadth
FROM ({_TAGGED.format(text="question", rows=_DISTINCT_QUESTIONS)})
"""

ENTITIES = f"SELECT query_id, normalized, country_codes, years FROM ({_QUESTIONS})"

_WITH_HITS = f"""
WITH valid AS (
    FROM ({_QUESTIONS}) WHERE listed BETWEEN 1 AND 20 AND (question <> '' OR question = '' AND NOT on_socket)
),
by_text AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY indicator_code)::INT AS rank, i.*, 'text' AS via
    FROM valid JOIN indicator_catalog AS i ON {CONTAINS.format("normalized")}
    QUALIFY rank <= 50
),
hits AS (
    FROM by_text
    UNION ALL
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY list_position(country_codes, indicator_code))::INT,
           i.*, 'code'
    FROM valid JOIN indicator_catalog AS i ON list_contains(country_codes[1:3], indicator_code)
    WHERE NOT on_socket AND query_id NOT IN (SELECT query_id FROM by_text)
)
"""

MATCHED_INDICATORS = f"""
{_WITH_HITS}
SELECT query_id, rank, indicator_code, indicator_name, via FROM hits JOIN valid USING (query_id) WHERE rank <= listed
"""

_WITH_EVIDENCE = f"""
{_WITH_HITS},
evidence AS (
    SELECT query_id, row_number() OVER (
               PARTITION BY query_id ORDER BY list_position(country_codes, country_code), indicator_code, year
           )::INT AS position,
           country_code, indicator_code, year, value, source
    FROM hits JOIN valid USING (query_id) JOIN ({FACTS}) USING (indicator_code)
    WHERE rank <= breadth AND list_position(country_codes, country_code) <= breadth
      AND (len(years) = 0 OR list_contains(years, year))
)
"""

EVIDENCE = f"{_WITH_EVIDENCE} FROM evidence"

GROUNDED_QUESTIONS = f"""
{_WITH_EVIDENCE},
bullets AS (
    SELECT query_id, list(indicator_code ORDER BY rank) AS codes, '### Available Indicators' || string_agg(
        concat(chr(10), '- **', indicator_code, '** (', coalesce(indicator_name, 'None'), '): ',
               coalesce(nullif(description, ''), 'No description')), '' ORDER BY rank) AS indicators
    FROM hits JOIN valid USING (query_id) WHERE rank <= listed
    GROUP BY query_id
),
figures AS (
    SELECT query_id, count(*) AS row_count, concat_ws(chr(10), '', '', '### Economic Data',
        '| country_code | indicator_code | year | value | source |', '| --- | --- | --- | --- | --- |',
        string_agg(
            '| ' || concat_ws(' | ', country_code, indicator_code, year, coalesce(value::VARCHAR, 'None'), source)
                 || ' |',
            chr(10) ORDER BY position)) AS series
    FROM evidence
    GROUP BY query_id
)
SELECT query_id, asked_at, question, concat(coalesce(indicators, 'No data available.'), series) AS context,
       coalesce(row_count, 0) AS evidence_rows, coalesce(codes, []) AS sources
FROM valid LEFT JOIN bullets USING (query_id) LEFT JOIN figures USING (query_id)
"""

CONTEXTS = f"SELECT query_id, context FROM ({GROUNDED_QUESTIONS})"

PROMPTS_AND_SOURCES = f"""
SELECT query_id, concat_ws(chr(10), '', 'Context Data:', context, '', 'User Question: ' || question, '') AS prompt,
       sources
FROM ({GROUNDED_QUESTIONS})
"""

SEARCH_EVIDENCE = f"""
SELECT query_id, rank AS hit_rank, country_code, c.country_name, indicator_code, i.indicator_name, year, value, unit
FROM ({HYBRID_HITS})
JOIN ({_TAGGED.format(text="q", rows="SELECT query_id, q FROM search_requests")}) USING (query_id)
JOIN ({FACTS}) USING (indicator_code)
JOIN country_catalog AS c USING (country_code)
JOIN indicator_catalog AS i USING (indicator_code)
WHERE rank <= 5 AND list_position(country_codes, country_code) <= 5 AND (len(years) = 0 OR list_contains(years, year))
"""

MENTIONED_COUNTRIES = rf"""
WITH tagged AS ({_QUESTIONS}),
occurrences AS (
    SELECT query_id, country_code, place, place + length(name) AS after_name FROM (
        SELECT query_id, country_code, ' ' || lower(question) || ' ' AS padded, lower(country_name) AS name,
               unnest(range(2, length(padded))) AS place
        FROM tagged JOIN country_catalog ON country_name <> '' AND contains(lower(question), lower(country_name))
    )
    WHERE substr(padded, place, length(name)) = name
      AND NOT regexp_matches(substr(padded, place - 1, 1) || substr(padded, after_name, 1), '[\pL\pN_]')
)
SELECT query_id, country_code, bool_or(named) AS by_name, bool_or(NOT named) AS by_code FROM (
    SELECT query_id, country_code, true AS named FROM occurrences AS o
    WHERE NOT EXISTS (
        FROM occurrences AS longer
        WHERE longer.query_id = o.query_id AND longer.place <= o.place AND longer.after_name >= o.after_name
          AND longer.after_name - longer.place > o.after_name - o.place
    )
    UNION ALL
    SELECT query_id, country_code, false FROM tagged JOIN country_catalog ON list_contains(country_codes, country_code)
)
GROUP BY ALL
"""

CITATIONS = rf"""
SELECT query_id, position, code AS indicator_code,
       CASE WHEN i.indicator_code IS NULL THEN code ELSE indicator_name END AS indicator_name,
       i.indicator_code IS NOT NULL AS known
FROM (
    SELECT query_id, generate_subscripts(codes, 1)::INT AS position, unnest(codes) AS code FROM (
        SELECT query_id, regexp_extract_all(reply, '\[IND:([^\]]+)\]', 1) AS cited,
               {_ORDERED_DISTINCT.format("cited")} AS codes
        FROM ({_DISTINCT_QUESTIONS})
    )
)
LEFT JOIN indicator_catalog AS i ON i.indicator_code = code
"""

AUDITED_CITATIONS = rf"""
SELECT query_id, kind, ref, mentions,
       CASE WHEN kind = 'DOC' THEN CASE WHEN ref IN (SELECT doc_id FROM bronze_reports) THEN 'ok' ELSE 'unknown' END
            WHEN len(pieces) NOT IN (1, 3) THEN 'malformed'
            WHEN len(pieces) = 1 AND ref IN (SELECT indicator_code FROM indicator_catalog) THEN 'ok'
            WHEN value IS NOT NULL THEN 'ok'
            WHEN year IS NOT NULL THEN 'no_value'
            ELSE 'unknown' END AS status
FROM (
    SELECT query_id, marker[2:4] AS kind, marker[6:-2] AS ref, split(ref, ':') AS pieces, count(*)::INT AS mentions
    FROM (SELECT query_id, unnest(regexp_extract_all(reply, '\[(IND|DOC):[^\]]+\]')) AS marker FROM ({_DISTINCT_QUESTIONS}))
    GROUP BY query_id, marker
)
LEFT JOIN ({FACTS}) ON indicator_code = pieces[1] AND country_code = pieces[2] AND year::VARCHAR = pieces[3]
"""

CITED_PASSAGES_AND_FIGURES = f"""
WITH quoted AS (
    SELECT query_id, chunk_id, doc_id, max_hits,
           row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, chunk_id) AS place
    FROM ({SIMILARITIES})
    JOIN (SELECT chunk_id, min(doc_id) AS doc_id FROM ({ENRICHED_CHUNKS}) WHERE has_report AND text <> '' GROUP BY ALL)
        ON ref_type = 'report_chunk' AND ref_id = chunk_id
    QUALIFY place <= max_hits
),
passages AS (SELECT query_id, list(chunk_id ORDER BY place) AS chunk_ids FROM quoted GROUP BY ALL),
reports AS (
    SELECT query_id, list('DOC:' || doc_id ORDER BY place) AS markers
    FROM (SELECT query_id, doc_id, min(place) AS place FROM quoted GROUP BY ALL) GROUP BY ALL
),
figures AS (
    SELECT query_id, list(concat_ws(':', 'IND', indicator_code, country_code, year)
                          ORDER BY year DESC, indicator_code, country_code) AS markers
    FROM ({SEARCH_EVIDENCE}) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT query_id, coalesce(chunk_ids, []) AS chunk_ids,
       coalesce(figures.markers, []) || coalesce(reports.markers, []) AS citations
FROM ({VALID_SEARCHES})
LEFT JOIN passages USING (query_id) LEFT JOIN reports USING (query_id) LEFT JOIN figures USING (query_id)
WHERE {IS_SEARCHABLE_EMBEDDING}
"""

_NORMALIZED_TOKENS = (
    r"regexp_extract_all(strip_accents(lower(coalesce({0}, ''))), '[\pL\p{{Nd}}]+')"
)
_TOKENIZED_QUESTIONS = f"SELECT query_id, country_codes, years, {_NORMALIZED_TOKENS.format('question')} AS words FROM ({_QUESTIONS})"
# DuckDB computes Levenshtein distance over bytes, so first map each distinct character in the pair to a single byte.
_SINGLE_BYTE_ENCODED = "array_to_string(list_transform(string_split({0}, ''), lambda c: chr(instr(letters, c)::INT)), '')"

FUZZY_MATCHED_COUNTRIES = f"""
WITH names AS (
    SELECT country_code, array_to_string({_NORMALIZED_TOKENS.format("country_name")}, '') AS spelling, length(spelling) AS size
    FROM country_catalog
),
spans AS MATERIALIZED (
    SELECT query_id, low, high, array_to_string(words[low:high], '') AS span
    FROM (
        SELECT *, unnest(range(low, least(len(words), low + (SELECT max(size) + 2 FROM names)) + 1)) AS high
        FROM (SELECT query_id, words, unnest(range(1, len(words) + 1)) AS low FROM ({_TOKENIZED_QUESTIONS}))
    )
),
measured AS (
    SELECT span, country_code, size,
           levenshtein({_SINGLE_BYTE_ENCODED.format("span")}, {_SINGLE_BYTE_ENCODED.format("spelling")})::INT AS distance
    FROM (
        SELECT *, span || spelling AS letters
        FROM (SELECT DISTINCT span FROM spans) JOIN names ON size > 0 AND abs(length(span) - size) <= 2
        WHERE levenshtein(span, spelling) <= 2 + strlen(letters) - length(letters)
    )
),
matches AS MATERIALIZED (
    FROM spans JOIN measured USING (span) WHERE distance <= least(size // 5, 2)
    QUALIFY distance = min(distance) OVER (PARTITION BY query_id, low, high)
)
SELECT query_id, country_code, min(distance) AS distance
FROM matches AS own ANTI JOIN matches AS wider
  ON own.query_id = wider.query_id AND wider.low <= own.low AND own.high <= wider.high
 AND wider.high - wider.low > own.high - own.low AND wider.size > own.size
GROUP BY ALL
"""

_SHORT_NAME = _NORMALIZED_TOKENS.format(
    "split_part(split_part(indicator_name, ',', 1), '(', 1)"
)

REQUESTED_FACTS = f"""
WITH asked AS MATERIALIZED (
    SELECT query_id, country_codes, ' ' || array_to_string(words, ' ') || ' ' AS spaced, years[1] AS start_year,
           CASE WHEN len(years) > 1 OR NOT regexp_matches(spaced, ' (since|after) ' || years[1] || ' ')
                THEN years[-1] END AS end_year
    FROM ({_TOKENIZED_QUESTIONS})
),
countries AS (
    SELECT query_id, country_code FROM ({FUZZY_MATCHED_COUNTRIES}) UNION SELECT query_id, unnest(country_codes) FROM asked
),
indicators AS MATERIALIZED (
    SELECT query_id, start_year, end_year, indicator_code, unit
    FROM asked JOIN (SELECT *, array_to_string({_SHORT_NAME}, ' ') AS name FROM indicator_catalog)
      ON list_contains(country_codes, indicator_code) OR name <> '' AND contains(spaced, ' ' || name || ' ')
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY year DESC, indicator_code, country_code)::INT AS position,
       start_year, end_year, country_code, indicator_code, year, value, unit
FROM (
    FROM indicators JOIN countries USING (query_id) JOIN ({FACTS}) USING (country_code, indicator_code)
    WHERE year BETWEEN coalesce(start_year, year) AND coalesce(end_year, year)
    QUALIFY dense_rank() OVER (PARTITION BY query_id ORDER BY indicator_code) <= 5
)
"""
