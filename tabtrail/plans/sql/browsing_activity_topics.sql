-- The fact table with the labels of four sites.
WITH labels AS (
    SELECT domain AS site, url,
           if(count(DISTINCT topics) = 1, any_value(topics),
              list_sort(list_distinct(flatten(list(topics))))) AS topics
    FROM url_topics
    GROUP BY ALL
), per_url AS (
    SELECT url,
           any_value(topics) FILTER (site = 'forum.example') AS forum_classification,
           any_value(topics) FILTER (site = 'games.example') AS games_classification,
           any_value(topics) FILTER (site = 'm.social.example') AS social_classification,
           any_value(topics) FILTER (site = 'search.finder.example') AS search_classification
    FROM labels
    GROUP BY url
)
FROM {{browsing_activity}} LEFT JOIN per_url USING (url)
