WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2])
        FOR i IN generate_series(1, greatest(len(w) - 2, 1))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY a, b
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
