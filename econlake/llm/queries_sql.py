"""Brute-force DuckDB SQL reference implementations of the corpus queries."""

from econlake.llm.decontamination import UNSPACED_SCRIPT_RANGES

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS_SQL = rf"regexp_extract_all(regexp_replace(lower(text), '[{UNSPACED_SCRIPT_RANGES}]', ' \0 ', 'g'), '[\pL\pM\pN]+')"

_SHINGLES_SQL = """
SELECT DISTINCT {id}, unnest(list_transform(
    range(1, greatest(len(words) - {width}, 0) + 2),
    lambda start: array_to_string(words[start:start + {width} - 1], ' '))) AS shingle
FROM (SELECT {id}, {words} AS words FROM {table})
WHERE len(words) > 0
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    {_SHINGLES_SQL.format(id="doc_id", width=3, words=_WORDS_SQL.format(text=_ASCII_LOWER_SQL), table="documents")}
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_DOC_SHINGLES_SQL = " UNION ".join(
    _SHINGLES_SQL.format(id="doc_id", width=n, words=_TERMS_SQL, table="documents")
    for n in range(1, 6)
)

CONTAINED_ITEMS = f"""
WITH held AS ({_DOC_SHINGLES_SQL}),
wanted AS ({_SHINGLES_SQL.format(id="item_id", width=5, words=_TERMS_SQL, table="benchmark")})
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, shared_shingles / item_shingles AS containment
FROM held JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM wanted) USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING 100 * shared_shingles >= 80 * item_shingles
"""

BASE_QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: line ~ '(?s).*[^\x20\x09-\x0D].*') AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, start FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
               unnest(list_transform(range(1, len(words) - 3), lambda first: words[first:first + 4])) AS phrase
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

HARD_NEGATIVE_TRIPLETS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS integers
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
           list_inner_product(anchor.integers, other.integers)::BIGINT AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    FROM scores WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives AS p JOIN scores AS n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""
