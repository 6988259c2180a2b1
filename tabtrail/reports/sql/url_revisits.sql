-- First visits, reloads and returns per site.
WITH waits AS (
    SELECT domain, date_diff('second', lag(datetime) OVER w, datetime) AS wait
    FROM raw_history
    WHERE datetime IS NOT NULL AND url IS NOT NULL AND domain IS NOT NULL
    WINDOW w AS (PARTITION BY account_id, domain, url ORDER BY datetime, id)
)
SELECT domain, count(*) - count(wait) AS first_visits, count(*) FILTER (wait <= 60) AS reloads,
       count(*) FILTER (wait > 60) AS return_visits,
       (median(wait) FILTER (wait > 60))::DOUBLE AS median_return_seconds
FROM waits
GROUP BY ALL
