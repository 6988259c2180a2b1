-- Browser, video and analytics events on one sessionized timeline per account.
WITH events (source, account_id, activity_at, url) AS (
    SELECT 'browser', account_id, date_trunc('second', datetime), url FROM raw_history
    UNION ALL SELECT 'video', account_id, activity_at, url FROM {{video_records}}
    UNION ALL SELECT 'analytics', account_id, activity_at, url FROM {{analytics_records}}
), merged AS (
    SELECT account_id, activity_at, url,
           list(DISTINCT source ORDER BY source) AS sources, count(*) AS reports,
           date_diff('minute', lag(activity_at) OVER (PARTITION BY account_id ORDER BY activity_at),
                     activity_at) AS idle
    FROM events
    WHERE activity_at IS NOT NULL AND url != ''
    GROUP BY account_id, activity_at, url
)
SELECT * EXCLUDE (idle),
       1 + count(*) FILTER (idle >= 20) OVER (PARTITION BY account_id ORDER BY activity_at)
           AS session_id
FROM merged
