-- Each account's sessions of video watches.
WITH gaps AS (
    SELECT *, date_diff('minute', lag(watched_at) OVER w, watched_at) AS idle
    FROM (SELECT DISTINCT account_id, watched_at, url FROM {{video_watches}})
    WINDOW w AS (PARTITION BY account_id ORDER BY watched_at)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (idle >= 20) OVER w AS session_id
    FROM gaps
    WINDOW w AS (PARTITION BY account_id ORDER BY watched_at)
)
SELECT account_id, session_id, min(watched_at) AS started_at, max(watched_at) AS ended_at,
       count(*) AS watches, count(DISTINCT url) AS videos
FROM numbered
GROUP BY ALL
