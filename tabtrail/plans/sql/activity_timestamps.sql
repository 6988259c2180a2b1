-- The zone and UTC time of every HTML record.
WITH bodies AS (
    SELECT source, file_id, record_no, account_id,
           string_agg(piece, ' ' ORDER BY place) FILTER (cell_no = 1) AS body,
           'janv.|févr.|mars|avr.|mai|juin|juil.|août|sept.|oct.|nov.|déc.' AS months
    FROM {{record_tokens}}
    GROUP BY ALL
), passages AS (
    SELECT *, regexp_split_to_array(regexp_extract_all(
               regexp_replace(body, '[\s\pZ]+', ' ', 'g'),
               '\d\d? (' || replace(months, '.', '\.') || ') \d{4}, \d\d:\d\d:\d\d CES?T'
           )[-1], ',? ') AS part
    FROM bodies
)
SELECT source, file_id, record_no, account_id, part[5] AS zone,
       try_strptime(
           concat_ws(' ', part[3], list_position(string_split(months, '|'), part[2]),
                     part[1], part[4]),
           '%Y %m %d %H:%M:%S'
       ) - to_hours(if(part[5] = 'CET', 1, 2)) AS activity_at
FROM passages
