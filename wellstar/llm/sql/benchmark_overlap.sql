WITH words AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE side = 'item' AND len(w) > 0
), windows AS (
    SELECT side, id, width, unnest(generate_series(1, len(w) - width + 1)) AS place,
        unnest([w[i:i + width - 1] FOR i IN generate_series(1, len(w) - width + 1)]) AS run
    FROM words JOIN widths ON side = 'document' OR width = least(len(w), 10)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i ON d.run = i.run WHERE d.side = 'document' AND i.side = 'item'
)
SELECT id AS doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM words LEFT JOIN hit_words USING (id) WHERE side = 'document' GROUP BY id
