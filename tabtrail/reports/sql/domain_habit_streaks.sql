-- Each account's longest run of days on each site.
WITH days AS (
    SELECT DISTINCT account_id, domain, datetime::DATE AS day
    FROM raw_history
    WHERE datetime IS NOT NULL AND domain IS NOT NULL
), starts AS (
    FROM days EXCEPT SELECT account_id, domain, day + 1 FROM days
)
SELECT account_id, domain, count(*) AS active_days,
       min(days.day) AS first_day, max(days.day) AS last_day,
       max(days.day - starts.day + 1) AS longest_streak,
       first(starts.day ORDER BY days.day - starts.day DESC, days.day) AS streak_start
FROM days ASOF JOIN starts USING (account_id, domain, day)
GROUP BY ALL
