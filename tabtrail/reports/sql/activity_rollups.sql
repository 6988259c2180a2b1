-- Visits, sessions and dwell by site, weekday and part of the day, with subtotals.
SELECT (3 - bit_count(grouping(domain, day_of_week, time_of_day)))::BIGINT AS depth,
       domain, day_of_week, time_of_day, count(*) AS visits,
       count(DISTINCT (account_id, session_id)) AS sessions, sum(dwell)::BIGINT AS dwell_seconds
FROM {{account_timeline}} JOIN {{time_enrichment}} USING (id)
WHERE url IS NOT NULL
GROUP BY ROLLUP (domain, day_of_week, time_of_day)
HAVING count(*) > 0
