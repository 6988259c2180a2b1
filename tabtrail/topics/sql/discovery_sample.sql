-- The listed sites' visits, up to each site's sample limit.
SELECT domain, id, title, url
FROM raw_history JOIN {{topic_stage_gates}} USING (domain)
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY id) <= entries
