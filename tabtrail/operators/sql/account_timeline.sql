-- Each account's dated visits in order, with their gaps, session and dwell.
WITH gaps AS (
    SELECT *, row_number() OVER w AS step,
           date_diff('second', lag(datetime) OVER w, datetime) AS gap,
           date_diff('minute', lag(datetime) OVER w, datetime) AS idle,
           date_diff('second', datetime, lead(datetime) OVER w) AS gap_ahead
    FROM raw_history
    WHERE datetime IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY datetime, id)
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (idle >= 20) OVER (PARTITION BY account_id ORDER BY step)
               AS session_id
    FROM gaps
)
SELECT *, coalesce(date_diff('second', datetime, lead(datetime) OVER s), 0) AS dwell,
       lag(domain) OVER s AS domain_before, lag(client_id) OVER s AS client_before
FROM numbered
WINDOW s AS (PARTITION BY account_id, session_id ORDER BY step)
