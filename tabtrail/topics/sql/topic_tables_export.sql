-- Every topic and label row under its per-site table name.
WITH exported (suffix, domain, subject, detail, first_list, second_list) AS (
    SELECT 'DISCOVERED_TOPICS_IN_HISTORY', * FROM discovered_topics
    UNION ALL SELECT 'REFINED_TOPICS', * FROM refined_topics
    UNION ALL SELECT 'CLASSIFICATION_HISTORY_TABLE', domain, url, title, topics, [] FROM url_topics
), named AS (
    SELECT *, array_to_string(string_split(domain, '.')[:-2], '_') AS stem,
           upper(coalesce(nullif(stem, ''), domain)) || '_' || suffix AS table_name
    FROM exported
)
SELECT table_name, domain, count(DISTINCT domain) OVER (PARTITION BY table_name) > 1 AS name_shared,
       subject, detail, coalesce(first_list, []) AS first_list,
       coalesce(second_list, []) AS second_list
FROM named
