-- URLs labelled more than once on a site.
SELECT domain, url, count(*) AS n_records,
       count(DISTINCT list_sort(list_distinct(topics))) > 1 AS conflicting
FROM url_topics
WHERE url IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
