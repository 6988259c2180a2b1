-- Each site's discovered topics as numbered text.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY topic_name, description) AS n
    FROM discovered_topics
)
SELECT domain, count(*) AS topics,
       string_agg(format(E'Topic {}:\n- Name: {}\n- Description: {}\n',
                         n, topic_name, coalesce(description, 'None')), chr(10) ORDER BY n)
           AS topic_text
FROM numbered
GROUP BY domain
