-- Each account's visits and shared-out dwell per week and topic.
WITH labelled AS (
    SELECT *, dwell / count(*) OVER (PARTITION BY id) AS share
    FROM {{account_timeline}} LEFT JOIN {{url_labels}} USING (url)
    WHERE url IS NOT NULL
)
SELECT account_id, date_trunc('week', datetime)::DATE AS week, topic,
       count(*) AS visits, sum(share) AS dwell_seconds
FROM labelled
GROUP BY ALL
