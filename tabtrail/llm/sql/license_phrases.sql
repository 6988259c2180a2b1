-- The base columns of document_licenses.
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases (words, label) AS (
    VALUES (['cc', 'by'], 'cc-by'),
           (['general', 'public', 'license'], 'gpl'),
           (['all', 'rights', 'reserved'], 'reserved')
), places AS (
    SELECT doc, label,
           unnest([i FOR i IN range(len(s.words)) IF s.words[i + 1 : i + len(p.words)] = p.words]) AS place
    FROM split AS s, phrases AS p
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc)
GROUP BY doc, doc_id, len(words)
