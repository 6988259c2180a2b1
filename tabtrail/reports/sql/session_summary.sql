-- One row per account and session.
WITH visits AS (
    SELECT *, count(domain) OVER (PARTITION BY account_id, session_id, domain) AS on_domain
    FROM {{account_timeline}}
)
SELECT account_id, session_id, min(datetime) AS started_at, max(datetime) AS ended_at,
       date_diff('second', min(datetime), max(datetime)) AS duration_seconds,
       count(*) AS visits, count(DISTINCT domain) AS domains,
       first(url ORDER BY step) AS entry_url, last(url ORDER BY step) AS exit_url,
       first(domain ORDER BY on_domain DESC, domain) AS top_domain
FROM visits
GROUP BY ALL
