-- Moves between two sites within a session.
SELECT domain_before AS from_domain, domain AS to_domain, count(*) AS moves,
       count(DISTINCT account_id) AS accounts, count(*) FILTER (gap <= 60) AS quick_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY domain_before) AS share
FROM {{account_timeline}}
WHERE domain_before != domain
GROUP BY domain_before, domain
