-- Each account's days, idle ones included, with a seven-day average.
WITH active AS (
    SELECT account_id, datetime::DATE AS day, count(*) AS n,
           count(*) FILTER (idle IS NULL OR idle >= 20) AS starts, sum(dwell)::BIGINT AS seconds
    FROM {{account_timeline}}
    GROUP BY ALL
), calendar AS (
    SELECT account_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM active
    GROUP BY account_id
)
SELECT account_id, day, coalesce(n, 0) AS visits, coalesce(starts, 0) AS sessions_started,
       coalesce(seconds, 0) AS dwell_seconds,
       avg(coalesce(seconds, 0)) OVER (PARTITION BY account_id ORDER BY day ROWS 6 PRECEDING)
           AS dwell_7d_avg
FROM calendar LEFT JOIN active USING (account_id, day)
