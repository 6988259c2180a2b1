-- The fields and time of each analytics record.
WITH cells AS (
    SELECT source, file_id, record_no, cell_no, in_header,
           list(piece ORDER BY place) FILTER (piece IS NOT NULL) AS pieces,
           first(href ORDER BY place) FILTER (href IS NOT NULL) AS href
    FROM {{record_tokens}}
    WHERE source = 'analytics'
    GROUP BY ALL
), records AS (
    SELECT source, file_id, record_no,
           any_value(array_to_string(pieces, '')) FILTER (in_header) AS header,
           any_value(href) FILTER (cell_no = 1) AS link,
           any_value(regexp_split_to_array(array_to_string(pieces, ' '), '[\s\pZ]+'))
               FILTER (cell_no = 1) AS words,
           first(array_to_string(pieces, ' ') ORDER BY cell_no)
               FILTER (cell_no > 0 AND contains(array_to_string(pieces, ' '), 'Produits'))
               AS product
    FROM cells
    GROUP BY ALL
)
SELECT file_id, account_id, coalesce(header, '') AS header,
       coalesce(nullif(regexp_extract(link, 'q=(http.*?)&', 1), ''), link, '') AS url,
       if(len(words) >= 4, array_to_string(words[-4:], ' '), '') AS datetime_text,
       coalesce(product, '') AS product, activity_at
FROM records NATURAL JOIN {{activity_timestamps}}
