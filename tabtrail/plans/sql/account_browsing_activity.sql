-- The fact table with a timeline for each account.
SELECT account_id, id, title, datetime AS visit_date,
       seconds_since_last_visit, seconds_until_next_visit, minutes_since_last_visit,
       seconds_since_last_visit_categories, attention_span, session_id_20_min AS session_id,
       times.* EXCLUDE (id), url, domain, parts.* EXCLUDE (url, path_level_6, domain_depth_3)
FROM raw_history
JOIN {{account_sessions}} USING (id)
JOIN {{time_enrichment}} AS times USING (id)
JOIN {{url_parts}} AS parts USING (url)
