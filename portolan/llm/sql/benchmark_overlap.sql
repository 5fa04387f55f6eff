-- Every run of a document's words, of every length that a window has, is looked up as text.
WITH texts AS (
    SELECT 'item' AS kind, item_id AS id, text FROM benchmark
    UNION ALL SELECT 'document', doc_id, text FROM documents
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::TEXT AS item_id, least(len(words), 10) AS width,
           array_to_string(words[place:place + 9], ' ') AS phrase
    FROM split, generate_series(1, greatest(len(words) - 9, 1)) places(place)
    WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT id, place, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM split, (SELECT DISTINCT width FROM windows),
         generate_series(1, len(words) - width + 1) places(place)
    WHERE kind = 'document'
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS word
    FROM runs JOIN windows USING (phrase)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document' GROUP BY id, n_words
