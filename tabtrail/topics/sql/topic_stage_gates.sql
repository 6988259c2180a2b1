-- Each listed site's finished stages and remaining budget.
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM raw_history WHERE domain = site.domain) AS visits,
           (SELECT count(*) FROM discovered_topics WHERE domain = site.domain) AS discovered_rows,
           (SELECT count(*) FROM refined_topics WHERE domain = site.domain) AS refined_rows,
           (SELECT count(DISTINCT url) FROM url_topics WHERE domain = site.domain)
               AS classified_urls
    FROM site_settings AS site
)
SELECT domain, if(sample_limit BETWEEN 1 AND visits, sample_limit, visits) AS entries,
       discovered_rows, refined_rows,
       discovered_rows >= greatest(1, entries // 1000) AS discovery_ready,
       refined_rows >= 3 AS refinement_ready, classified_urls,
       greatest(0, coalesce(llm_limit, 10000) - classified_urls) AS budget_left
FROM counted
