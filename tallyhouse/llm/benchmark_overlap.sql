WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT doc, is_item, id, least(len(words), 10) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run FROM words
), windows AS (
    SELECT id AS item_id, size, run FROM runs WHERE is_item AND len(run) = size
), passages AS (
    SELECT doc, place, sizes.size, run[1:sizes.size] AS run FROM runs, (SELECT DISTINCT size FROM windows) sizes WHERE NOT is_item
), hits AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit FROM passages JOIN windows USING (size, run)
), leaks AS (
    SELECT doc, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, leaks.doc IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks ON leaks.doc = texts.doc
WHERE NOT is_item
