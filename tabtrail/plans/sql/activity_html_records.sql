-- The text and links of every HTML record.
SELECT source, file_id, record_no, account_id,
       coalesce(string_agg(piece, chr(10) ORDER BY place), '') AS text,
       coalesce(list(href ORDER BY place) FILTER (href IS NOT NULL), []) AS hrefs
FROM {{record_tokens}}
GROUP BY ALL
