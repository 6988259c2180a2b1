-- The tags and text nodes of every HTML record in document order, with entities decoded.
-- Only the few named entities listed here are known.
WITH files AS (
    SELECT 'video' AS source, * FROM video_exports
    UNION ALL SELECT 'analytics', * FROM analytics_exports
), records AS (
    SELECT source, file_id, account_id, generate_subscripts(pieces, 1) AS record_no,
           regexp_extract_all(unnest(pieces), '<[^>]*>|[^<]+') AS tokens
    FROM (
        SELECT *, string_split(replace(content, '<div class="outer-cell', chr(1) || '<div class="'),
                               chr(1))[2:] AS pieces
        FROM files
    )
), tokens AS (
    SELECT * EXCLUDE (tokens), generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM records
), nested AS (
    SELECT *,
           sum((token LIKE '<div%')::INT - (token = '</div>')::INT) OVER w AS depth,
           last_value(if(token SIMILAR TO '</?div.*', token, NULL) IGNORE NULLS) OVER w AS div,
           last_value(if(token SIMILAR TO '</?a[ >].*', token, NULL) IGNORE NULLS) OVER w AS a,
           count(*) FILTER (token LIKE '<div class="content-cell%') OVER w AS cells,
           count(*) FILTER (token LIKE '<a %') OVER w AS anchors,
           array_to_string(list_transform(
               regexp_extract_all(token, '&#?\w+;|[^&]+|&'),
               lambda piece: CASE
                   WHEN piece LIKE '&#%' THEN chr(replace(piece[3:-2], 'x', '0x')::INT)
                   ELSE coalesce(MAP {
                       '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
                       '&emsp;': chr(8195), '&agrave;': 'à', '&eacute;': 'é'
                   }[piece], piece) END
           ), '') AS decoded
    FROM tokens
    WINDOW w AS (PARTITION BY source, file_id, record_no ORDER BY place)
)
SELECT source, file_id, record_no, account_id, place,
       if(div LIKE '%content-cell%', cells, NULL) AS cell_no,
       div LIKE '%header-cell%' AS in_header,
       if(a LIKE '<a%', anchors, NULL) AS anchor_no,
       if(token LIKE '<a %href=%', regexp_extract(decoded, '(?s)href="(.*)">', 1), NULL) AS href,
       if(token LIKE '<%', NULL, decoded) AS node,
       nullif(regexp_replace(node, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS piece
FROM nested
QUALIFY min(depth) OVER (PARTITION BY source, file_id, record_no ORDER BY place) > 0
