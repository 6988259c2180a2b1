-- How much of each site's traffic is labelled.
WITH stored AS (
    SELECT domain, url,
           len(list_filter(flatten(list(topics)),
                           lambda label: label NOT IN ('None', 'Other', 'Scrolling'))) > 0 AS useful
    FROM url_topics
    GROUP BY domain, url
)
SELECT domain, domain IN (SELECT domain FROM site_settings) AS listed, count(*) AS visits,
       count(DISTINCT url) AS urls, count(DISTINCT url) FILTER (useful IS NOT NULL) AS stored_urls,
       count(DISTINCT url) FILTER (useful) AS useful_urls,
       count(*) FILTER (useful) / count(*) AS useful_visit_share
FROM raw_history LEFT JOIN stored USING (domain, url)
WHERE domain IS NOT NULL AND url IS NOT NULL
GROUP BY domain
