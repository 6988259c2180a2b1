-- One row per run of consecutive feed visits in a session.
WITH feed_visits AS (
    SELECT *, step - row_number() OVER (PARTITION BY account_id ORDER BY step) AS run
    FROM {{account_timeline}} AS visits
    SEMI JOIN {{feed_patterns}} AS feeds ON feeds.domain = visits.domain AND contains(url, pattern)
)
SELECT first(id ORDER BY step) AS first_id, account_id, min(datetime) AS started_at,
       count(*) AS visits, count(DISTINCT domain) AS domains, sum(dwell)::BIGINT AS dwell_seconds
FROM feed_visits
GROUP BY account_id, session_id, run
