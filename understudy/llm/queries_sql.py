"""Brute-force reference queries for testing the corpus jobs that can be expressed in DuckDB SQL."""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT row_no,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM words WINDOW own AS (PARTITION BY row_no ORDER BY place)
    QUALIFY row_number() OVER own <= greatest(n - 2, 1)),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.row_no, b.row_no AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no != b.row_no GROUP BY ALL),
links AS (
    SELECT s.row_no, s.other
    FROM shared s JOIN sizes a ON a.row_no = s.row_no JOIN sizes b ON b.row_no = s.other
    WHERE 100 * n >= 90 * (a.size + b.size - n)),
reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION SELECT l.other, r.doc_id FROM reached r JOIN links l USING (row_no))
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(r.doc_id) FROM reached r WHERE r.row_no = t.row_no) AS component_id,
    (SELECT count(*) FROM links l WHERE l.row_no = t.row_no) AS n_links
FROM texts t LEFT JOIN sizes USING (row_no)
"""
