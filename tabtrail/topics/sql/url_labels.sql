-- One row per URL and label that any site gave it.
SELECT DISTINCT url, topic
FROM (SELECT url, unnest(topics) AS topic FROM url_topics)
WHERE url IS NOT NULL AND topic IS NOT NULL
