WITH split AS (
    SELECT row_number() OVER () AS row, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row, is_item, id, width,
           unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS text
    FROM split, widths
    WHERE NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT d.row, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows AS d JOIN windows AS i USING (text)
    WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (row)
WHERE NOT is_item
GROUP BY row, id, len(words)
