-- Each account's days on each site, as the browser and as analytics saw them.
WITH records AS (
    FROM {{analytics_records}}
), seen (side, account_id, domain, day) AS (
    SELECT 'browser', account_id, domain, datetime::DATE FROM raw_history
    UNION
    SELECT 'analytics', account_id, regexp_replace(lower(path_level_1), '^www\.', ''),
           activity_at::DATE
    FROM records JOIN (WITH raw_history AS (FROM records) FROM {{url_parts}}) USING (url)
)
SELECT account_id, domain, count(*) FILTER (side = 'browser') AS browser_days,
       count(*) FILTER (side = 'analytics') AS analytics_days,
       count(*) - count(DISTINCT day) AS shared_days,
       if(count(DISTINCT side) = 2, 'both', min(side) || '_only') AS seen_in
FROM seen
WHERE domain IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
