WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, count(*) OVER onward = 13 AS is_whole, string_agg(word, ' ') OVER onward AS passage
    FROM words
    WINDOW onward AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS is_repeat FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM covered WHERE NOT is_removed GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
