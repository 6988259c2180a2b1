-- Each account's ten sites with most dwell per month.
WITH monthly AS (
    SELECT account_id, date_trunc('month', datetime)::DATE AS month, domain,
           count(*) AS visits, sum(dwell)::BIGINT AS dwell_seconds
    FROM {{account_timeline}}
    WHERE domain IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT account_id, (month + INTERVAL 1 MONTH)::DATE AS month, domain, dwell_seconds AS seconds
    FROM monthly
)
SELECT account_id, month,
       row_number() OVER (PARTITION BY account_id, month
                          ORDER BY dwell_seconds DESC, visits DESC, domain) AS place,
       domain, visits, dwell_seconds, coalesce(seconds, 0) AS previous_dwell_seconds
FROM monthly LEFT JOIN earlier USING (account_id, month, domain)
QUALIFY place <= 10
