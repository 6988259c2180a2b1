-- The failures of every declared check.
WITH checked (table_name, domain, column_name, value, orphan) AS (
    SELECT 'raw_history', NULL::VARCHAR, 'id', id::VARCHAR, NULL::BOOLEAN FROM raw_history
    UNION ALL
    SELECT 'browsing_activity', NULL, 'id', id::VARCHAR, id NOT IN (SELECT id FROM raw_history)
    FROM raw_history WHERE url IS NOT NULL
    UNION ALL
    SELECT 'url_topics', domain, 'url', url,
           url IS NOT NULL AND url NOT IN (SELECT url FROM raw_history WHERE url IS NOT NULL)
    FROM url_topics
), counted AS (
    SELECT *, count(*) AS n FROM checked GROUP BY ALL
), results AS (
    SELECT table_name, domain, column_name,
           count(value) FILTER (n > 1) AS "unique",
           coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS not_null,
           if(table_name = 'raw_history', NULL, coalesce(sum(n) FILTER (orphan), 0))::BIGINT
               AS relationships
    FROM counted
    GROUP BY table_name, domain, column_name
)
SELECT *, failures = 0 AS passed
FROM results UNPIVOT (failures FOR check_name IN ("unique", not_null, relationships))
