-- The label rows that a classifier learns from.
SELECT domain, url, title, list_sort(list_distinct(topics)) AS topics
FROM url_topics
WHERE title IS NOT NULL AND list_count(topics) > 0
