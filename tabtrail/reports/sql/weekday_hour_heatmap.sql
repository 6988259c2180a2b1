-- Each account's 168 hours of the week.
WITH dated AS (
    SELECT account_id, dayofweek(datetime) * 24 + hour(datetime) AS cell, datetime::DATE AS day
    FROM raw_history
    WHERE datetime IS NOT NULL AND url IS NOT NULL
), grid AS (
    SELECT account_id, count(*) AS total, unnest(range(168)) AS cell FROM dated GROUP BY account_id
)
SELECT account_id, cell // 24 AS day_of_week, cell % 24 AS hour_of_day, count(day) AS visits,
       count(DISTINCT day) AS active_days, count(day) / any_value(total) AS share
FROM grid LEFT JOIN dated USING (account_id, cell)
GROUP BY ALL
