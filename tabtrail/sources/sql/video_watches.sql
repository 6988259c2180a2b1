-- Each distinct dated watch.
SELECT DISTINCT account_id, activity_at AS watched_at, url, channel
FROM {{video_records}}
WHERE action = 'Watched' AND activity_at IS NOT NULL
