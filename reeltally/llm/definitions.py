"""Reference DuckDB SQL for the exact corpus queries, used by the tests to verify results.

These are brute-force implementations, suitable only for small tables.
"""

from string import ascii_lowercase, ascii_uppercase

_CASE_FOLD_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_CASE_FOLD_ARGS}) AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS is_dropped
    FROM keyed
    WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_COPY_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_CASE_FOLD_ARGS}), '[^ \t-\r]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""

NEAREST_SIGN_CODES_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([(part > 0)::INT FOR part IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part <> 0 FOR part IN embedding])
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, bit_count(xor(q.code, c.code)) AS distance
    FROM codes q JOIN codes c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank,
       vec_id, distance
FROM pairs
QUALIFY rank <= 10
"""
