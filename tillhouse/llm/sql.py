"""DuckDB SQL reference implementations of some of the queries in `queries`. Document ids must be unique."""

MINHASH_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT md5(text) AS text_key, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM (SELECT DISTINCT text FROM documents)
), masked AS (
    SELECT *,
        [if(regexp_matches(t, '[0-9]'), '<*>', t) FOR t IN regexp_extract_all(line, '[^\x20\x09-\x0D]+')] AS tokens,
        md5(array_to_string(tokens, ' ')) AS line_key
    FROM lines
), placed AS (
    SELECT line_key, texts, len(tokens) AS width, tokens[1:2] AS leaders,
        unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT line_key, tokens, count(DISTINCT text_key) AS texts FROM masked GROUP BY ALL)
), counted AS (
    SELECT *, sum(texts) OVER (PARTITION BY width, leaders, place, token) AS n FROM placed
), supports AS (
    SELECT line_key, list(n ORDER BY n DESC)[(7 * count(*) + 9) // 10] AS support FROM counted GROUP BY line_key
), templates AS (
    SELECT line_key, string_agg(if(n >= support, token, '<*>'), ' ' ORDER BY place) AS template
    FROM counted JOIN supports USING (line_key) WHERE support >= 5 GROUP BY line_key
), recurring AS (
    SELECT template FROM masked JOIN templates USING (line_key)
    WHERE NOT contains(template, '<*>') OR regexp_matches(template, '\pL')
    GROUP BY template HAVING count(DISTINCT text_key) >= 5
), cleaned AS (
    SELECT text_key, count(*) AS n_lines, count(template) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (template IS NULL), '') AS rest
    FROM masked LEFT JOIN (FROM templates SEMI JOIN recurring USING (template)) USING (line_key) GROUP BY text_key
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped, rest AS text
FROM documents LEFT JOIN cleaned ON text_key = md5(documents.text)
"""
