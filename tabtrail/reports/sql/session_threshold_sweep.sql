-- Sessions under each of six idle thresholds.
WITH numbered AS (
    SELECT threshold_minutes, account_id, datetime,
           count(*) FILTER (idle >= threshold_minutes)
               OVER (PARTITION BY threshold_minutes, account_id ORDER BY step) AS number
    FROM (SELECT *, unnest([1, 5, 10, 20, 30, 60])::BIGINT AS threshold_minutes
          FROM {{account_timeline}})
), sessions AS (
    SELECT threshold_minutes, count(*) AS visits,
           date_diff('second', min(datetime), max(datetime)) AS seconds
    FROM numbered
    GROUP BY threshold_minutes, account_id, number
)
SELECT threshold_minutes, count(*) AS sessions,
       count(*) FILTER (visits = 1) AS single_visit_sessions,
       max(visits) AS max_visits, avg(seconds) AS mean_duration_seconds
FROM sessions
GROUP BY ALL
