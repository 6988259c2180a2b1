-- Gaps and session numbers on each account's timeline.
WITH gaps AS (
    SELECT id, account_id, datetime,
           date_diff('second', lag(datetime) OVER w, datetime) AS seconds,
           date_diff('minute', lag(datetime) OVER w, datetime) AS minutes,
           date_diff('second', datetime, lead(datetime) OVER w) AS seconds_ahead,
           lag(datetime) OVER w IS NULL AS first
    FROM raw_history
    WINDOW w AS (PARTITION BY account_id ORDER BY datetime NULLS LAST, id)
)
SELECT id,
       seconds AS seconds_since_last_visit,
       minutes AS minutes_since_last_visit,
       seconds_ahead AS seconds_until_next_visit,
       CASE WHEN seconds <= 15 THEN '<15 seconds'
            WHEN seconds <= 60 THEN '15-60 seconds'
            WHEN seconds <= 180 THEN '1 min to 3 min'
            WHEN seconds < 12000 THEN '3 min to 20 min'
            ELSE '>20 min' END AS seconds_since_last_visit_categories,
       CASE WHEN seconds <= 60 THEN 'Quick Switching'
            WHEN seconds <= 12000 THEN 'Sustained Engagement'
            ELSE 'Session Break' END AS attention_span,
       count(*) FILTER (first OR minutes >= 20) OVER w AS session_id_20_min,
       count(*) FILTER (first OR minutes >= 5) OVER w AS session_id_5_min
FROM gaps
WINDOW w AS (PARTITION BY account_id ORDER BY datetime NULLS LAST, id)
