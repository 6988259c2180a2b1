-- The size and key state of the four models.
WITH stored (model, column_count, key, session) AS (
    SELECT 'stg_sessions', 8, id::VARCHAR, session_id_20_min FROM {{visit_sessions}}
    UNION ALL SELECT 'stg_time_enrichment', 4, id::VARCHAR, NULL FROM {{time_enrichment}}
    UNION ALL SELECT 'stg_url_parts', 10, url, NULL FROM {{url_parts}}
    UNION ALL
    SELECT 'fct_browsing_activity_enriched', 21, id::VARCHAR, session_id FROM {{browsing_activity}}
)
SELECT model, count(*) AS row_count, column_count::BIGINT AS column_count,
       count(DISTINCT key) AS distinct_keys, count(*) - count(key) AS null_keys,
       nullif(count(DISTINCT session), 0) AS sessions
FROM stored
GROUP BY ALL
