-- The status, size, period and original of each browser export.
WITH files AS (
    SELECT *,
           list_transform(history, lambda v: try_cast(v ->> 'time_usec' AS BIGINT)) AS times,
           list_transform(history, lambda v: v ->> 'url') AS urls
    FROM {{export_histories}}
)
SELECT file_id, account_id,
       CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'invalid'
            WHEN history IS NULL THEN 'no_history'
            WHEN len(history) = 0 THEN 'no_visits'
            ELSE 'ok' END AS status,
       coalesce(len(history), 0) AS visits,
       coalesce(len(times) - list_count(times), 0) AS undated_visits,
       coalesce(len(urls) - list_count(urls), 0) AS visits_without_url,
       make_timestamp(list_min(times)) AS first_visit,
       make_timestamp(list_max(times)) AS last_visit,
       nullif(min(file_id) OVER (PARTITION BY account_id, content), file_id) AS copy_of
FROM files
