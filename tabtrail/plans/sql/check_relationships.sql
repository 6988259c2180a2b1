-- Labelled URLs that were never visited.
SELECT domain, url, count(*) AS n_records
FROM url_topics ANTI JOIN raw_history USING (url)
WHERE url IS NOT NULL
GROUP BY ALL
