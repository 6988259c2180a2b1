-- The ordered lists of sites that enough sessions hold, grown by one site at a time.
WITH RECURSIVE visits AS MATERIALIZED (
    FROM {{account_timeline}}
), total AS MATERIALIZED (
    SELECT count(DISTINCT (account_id, session_id)) AS n FROM visits
), trails AS MATERIALIZED (
    SELECT account_id, session_id, step, domain
    FROM visits
    WHERE domain IS NOT NULL
    QUALIFY domain IS DISTINCT FROM
        lag(domain) OVER (PARTITION BY account_id, session_id ORDER BY step)
), matches (account_id, session_id, sites, last_step) AS (
    SELECT DISTINCT account_id, session_id, []::VARCHAR[], 0::BIGINT FROM trails
    UNION ALL
    SELECT account_id, session_id, list_append(sites, domain), min(step)
    FROM matches JOIN trails USING (account_id, session_id)
    WHERE step > last_step
    GROUP BY account_id, session_id, sites, domain
    QUALIFY count(*) OVER (PARTITION BY sites, domain)
        >= (SELECT greatest(5, ceil(n / 100)) FROM total)
)
SELECT sites, count(*) AS sessions, count(*) / (FROM total) AS share
FROM matches
WHERE len(sites) >= 2
GROUP BY sites
