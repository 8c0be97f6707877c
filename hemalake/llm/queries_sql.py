"""DuckDB reference SQL for some of the queries. Expects ``documents`` and ``labels`` views with unique ids."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_LINES = r"""
WITH
split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
repeats AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeats USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH
texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
    ) AS failed
    FROM split LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails_here,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone_before
    FROM judged, orders, (SELECT range::INT AS step FROM range(1, 6))
)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails_here AND NOT gone_before) AS kept,
    count(*) FILTER (fails_here AND NOT gone_before) AS removed,
    count(*) FILTER (fails_here AND gone_before) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails_here AND NOT gone_before AND quality = 1) AS good_lost,
    count(*) FILTER (fails_here AND NOT gone_before AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""

INFILLING_ROUND_TRIP = r"""
WITH
texts AS (SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS digest FROM documents),
draws AS (
    SELECT *, length(text) AS n, [('0x' || substr(digest, 1 + 8 * part, 8))::BIGINT FOR part IN range(4)] AS h
    FROM texts
),
cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM draws
),
pieces AS (
    SELECT *, '<P>' || left(text, low) AS prefix, '<M>' || substr(text, low + 1, high - low) AS middle,
        '<S>' || substr(text, high + 1) AS suffix
    FROM cuts
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
        ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM pieces
"""
