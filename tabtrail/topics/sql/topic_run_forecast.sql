-- The calls that the next topic run would make for each listed site.
SELECT domain, if(discovery_ready, 0, (entries + 999) // 1000) AS discovery_calls,
       (NOT refinement_ready)::BIGINT AS refinement_calls,
       count(DISTINCT batch_no) FILTER (route = 'llm') AS labelling_calls,
       count(*) FILTER (route = 'llm') AS llm_urls, count(*) FILTER (route = 'model') AS model_urls
FROM {{topic_stage_gates}} LEFT JOIN {{llm_budget_routing}} USING (domain)
GROUP BY ALL
