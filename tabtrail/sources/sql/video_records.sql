-- The fields and time of each record that links to a video.
WITH anchors AS (
    SELECT source, file_id, record_no, anchor_no, any_value(href) AS href,
           regexp_replace(coalesce(string_agg(node, '' ORDER BY place), ''),
                          '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS label
    FROM {{record_tokens}}
    WHERE source = 'video' AND anchor_no IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT *, if(starts_with(lead(href) OVER w, 'https://www.tube.example/channel/'),
                 lead(label) OVER w, 'Unknown') AS channel
    FROM anchors
    WINDOW w AS (PARTITION BY file_id, record_no ORDER BY anchor_no)
)
SELECT file_id, account_id,
       unnest(regexp_extract(text, '(\d{1,2} [\pL\pN_]+ 2025), (\d{2}:\d{2}:\d{2}) CEST',
                             ['date_text', 'time_text'])),
       CASE WHEN contains(text, 'Vous avez regardé') THEN 'Watched'
            WHEN contains(text, 'Vous avez recherché') THEN 'Searched'
            ELSE 'Unknown' END AS action,
       label AS title, channel, href AS url, activity_at
FROM (
    FROM followed
    WHERE starts_with(href, 'https://www.tube.example/watch?v=')
    QUALIFY row_number() OVER (PARTITION BY file_id, record_no ORDER BY anchor_no) = 1
)
NATURAL JOIN {{activity_html_records}}
NATURAL JOIN {{activity_timestamps}}
