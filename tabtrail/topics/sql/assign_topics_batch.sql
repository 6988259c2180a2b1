-- What the keyword model says about each unlabelled URL of the modelled sites.
WITH taxonomies AS (
    SELECT domain, list(DISTINCT topic_name ORDER BY topic_name) AS names
    FROM refined_topics
    GROUP BY domain
), answered AS (
    SELECT *,
           list_filter(names, lambda name: contains(lower(title), lower(split_part(name, ' ', 1))))
               AS fitting,
           CASE WHEN coalesce(title, '') = '' THEN ['None']
                WHEN len(fitting) = 0 THEN ['Other']
                ELSE fitting[:3] END AS answer
    FROM {{llm_budget_routing}} JOIN taxonomies USING (domain)
)
SELECT domain, url, title, batch_no,
       if(NOT list_contains(answer, 'Scrolling') AND EXISTS (
              FROM {{feed_patterns}} WHERE domain = answered.domain AND contains(url, pattern)
          ), list_append(answer, 'Scrolling'), answer) AS topics
FROM answered
