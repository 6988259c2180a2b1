-- Each site's distinct URLs with the title and id of their first visit.
SELECT domain, url, title, id AS first_id
FROM raw_history
WHERE url IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY domain, url)
