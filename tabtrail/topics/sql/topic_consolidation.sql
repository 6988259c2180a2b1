-- Groups of discovered topics, by following every chain of links.
WITH RECURSIVE links AS (
    SELECT DISTINCT domain, a.topic_name, b.topic_name AS other
    FROM discovered_topics AS a JOIN discovered_topics AS b USING (domain)
    WHERE lower(trim(a.topic_name, ' ')) = lower(trim(b.topic_name, ' '))
       OR list_has_any(list_filter(a.example_titles, lambda title: trim(title, ' ') != ''),
                       b.example_titles)
), reached AS (
    FROM links
    UNION
    SELECT reached.domain, reached.topic_name, links.other
    FROM reached JOIN links ON links.domain = reached.domain AND links.topic_name = reached.other
)
SELECT domain, topic_name, min(other) AS group_name, count(*) AS group_size
FROM reached
GROUP BY ALL
