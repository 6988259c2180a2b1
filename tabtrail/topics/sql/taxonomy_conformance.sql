-- Every label and refined topic of each site, with its kind and use.
WITH mentions AS (
    SELECT domain, url, unnest(topics) AS label,
           list_unique(list_filter(topics, lambda topic: topic != 'Scrolling')) > 3 AS overfull
    FROM url_topics
    UNION ALL
    SELECT domain, NULL, topic_name, false FROM refined_topics
), labels AS (
    SELECT domain, label, count(DISTINCT url) AS urls,
           count(DISTINCT url) FILTER (overfull) AS overfull_urls
    FROM mentions
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT labels.domain, label,
       CASE WHEN bool_or(topic_name = label) THEN 'topic'
            WHEN label IN ('None', 'Other', 'Scrolling') THEN 'reserved'
            WHEN count(topic_name) > 0 THEN 'variant'
            ELSE 'unknown' END AS kind,
       CASE kind WHEN 'topic' THEN label WHEN 'variant' THEN min(topic_name) END AS matched_topic,
       urls, overfull_urls
FROM labels
LEFT JOIN refined_topics AS known
    ON known.domain = labels.domain AND lower(trim(topic_name, ' ')) = lower(trim(label, ' '))
GROUP BY labels.domain, label, urls, overfull_urls
