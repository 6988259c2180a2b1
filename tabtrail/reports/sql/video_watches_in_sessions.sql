-- Each watch with the browsing session whose span holds it.
WITH spans AS (
    SELECT account_id AS owner, session_id, date_trunc('second', min(datetime)) AS began,
           date_trunc('second', max(datetime)) AS ended, list(url) AS urls
    FROM {{account_timeline}}
    GROUP BY ALL
)
SELECT DISTINCT account_id, watched_at, url, session_id,
       date_diff('second', began, watched_at) AS seconds_into_session,
       coalesce(list_contains(urls, url), false) AS seen_in_browser
FROM {{video_watches}}
LEFT JOIN spans ON owner = account_id AND watched_at BETWEEN began AND ended
