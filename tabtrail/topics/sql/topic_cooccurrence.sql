-- Each two topics of a site that share a URL.
WITH labels AS (
    SELECT DISTINCT domain, url, topic
    FROM (SELECT domain, url, unnest(topics) AS topic FROM url_topics)
    WHERE url IS NOT NULL AND topic NOT IN ('None', 'Other', 'Scrolling')
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY domain, topic) AS urls,
           count(DISTINCT url) OVER (PARTITION BY domain) AS n
    FROM labels
)
SELECT domain, a.topic AS topic_a, b.topic AS topic_b, count(*) AS urls_both,
       a.urls AS urls_a, b.urls AS urls_b, count(*) * n / (a.urls * b.urls) AS lift
FROM counted AS a JOIN counted AS b USING (domain, url, n)
WHERE a.topic < b.topic
GROUP BY domain, n, a.topic, b.topic, a.urls, b.urls
