-- The exported visits that the history lacks, numbered after its last id.
WITH visits AS (
    SELECT * EXCLUDE (file_id) FROM {{browser_visits}}
    EXCEPT
    SELECT * EXCLUDE (id, domain) FROM raw_history
)
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM raw_history) AS id)
FROM {{numbered_visits}}
