-- Each listed site's unlabelled URLs with their batch and route.
SELECT domain, url, title, first_id,
       (row_number() OVER (PARTITION BY domain ORDER BY first_id) - 1) // 20 AS batch_no,
       if(classified_urls + 20 * batch_no < coalesce(llm_limit, 10000), 'llm', 'model') AS route
FROM {{first_visits}}
ANTI JOIN url_topics USING (domain, url)
JOIN site_settings USING (domain)
JOIN {{topic_stage_gates}} USING (domain)
