-- What erasing the accounts that have been dormant since April 2025 takes out of each table.
WITH owned (table_name, account_id, time) AS (
    SELECT 'raw_history', account_id, datetime FROM raw_history
    UNION ALL SELECT 'browser_exports', account_id, uploaded_at FROM browser_exports
    UNION ALL SELECT 'history_csv_files', account_id, uploaded_at FROM history_csv_files
    UNION ALL SELECT 'video_exports', account_id, uploaded_at FROM video_exports
    UNION ALL SELECT 'analytics_exports', account_id, uploaded_at FROM analytics_exports
), accounts AS (
    SELECT account_id, coalesce(max(time) < TIMESTAMP '2025-04-01', true) AS dormant
    FROM owned GROUP BY account_id
), visits AS (
    FROM raw_history JOIN accounts USING (account_id)
), private AS (
    SELECT (SELECT list(url) FROM (SELECT url FROM visits GROUP BY url HAVING bool_and(dormant))) AS urls,
           (SELECT list(title) FROM (SELECT title FROM visits GROUP BY title HAVING bool_and(dormant))) AS titles
), marked (table_name, account_id, domain, deleted, changed) AS (
    SELECT table_name, account_id, NULL, dormant, false FROM owned JOIN accounts USING (account_id)
    UNION ALL SELECT 'url_topics', NULL, domain, list_contains(urls, url), false FROM url_topics, private
    UNION ALL SELECT 'llm_calls', NULL, domain, list_has_any(urls, [page.url FOR page IN entries]), false
              FROM llm_calls, private
    UNION ALL SELECT 'discovered_topics', NULL, domain, false, list_has_any(titles, example_titles)
              FROM discovered_topics, private
    UNION ALL SELECT 'refined_topics', NULL, domain, false, list_has_any(titles, example_titles)
              FROM refined_topics, private
)
SELECT table_name, account_id, domain, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (changed) AS rows_changed, count(*) - rows_deleted AS rows_left
FROM marked
GROUP BY table_name, account_id, domain
