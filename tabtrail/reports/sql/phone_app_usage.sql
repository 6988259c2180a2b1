-- Each account's distinct dated phone records, summed up per app or site.
WITH uses AS (
    SELECT DISTINCT account_id, activity_at, header, url
    FROM {{analytics_records}}
    WHERE activity_at IS NOT NULL AND contains(product, 'Téléphone')
), gaps AS (
    SELECT *, date_diff('minute', lag(activity_at) OVER w, activity_at) AS idle
    FROM uses
    WINDOW w AS (PARTITION BY account_id ORDER BY activity_at)
), numbered AS (
    SELECT *, count(*) FILTER (idle >= 20) OVER w AS session_id
    FROM gaps
    WINDOW w AS (PARTITION BY account_id ORDER BY activity_at)
)
SELECT account_id, header, count(*) AS uses, count(DISTINCT activity_at::DATE) AS active_days,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (hour(activity_at) < 7) AS night_uses, max(activity_at) AS last_used_at
FROM numbered
GROUP BY ALL
