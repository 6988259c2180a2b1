-- One row per account and device.
SELECT account_id, nullif(client_id, '') AS client_id, count(*) AS visits,
       count(DISTINCT session_id) AS sessions, sum(dwell)::BIGINT AS dwell_seconds,
       max(datetime) AS last_seen,
       count(*) FILTER (nullif(visits.client_id, '') != nullif(client_before, '')) AS takeovers
FROM {{account_timeline}} AS visits
GROUP BY ALL
