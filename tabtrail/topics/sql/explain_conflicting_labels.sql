-- What the keyword model says, and why, about each URL whose label rows disagree.
WITH pages AS (
    SELECT domain, url, min(title) AS title, domain IN (SELECT domain FROM refined_topics) AS asked
    FROM url_topics JOIN {{check_unique_urls}} USING (domain, url)
    WHERE conflicting
    GROUP BY domain, url
), keywords AS (
    SELECT DISTINCT domain AS site, topic_name, lower(split_part(topic_name, ' ', 1)) AS keyword
    FROM refined_topics
)
SELECT domain, url, title,
       if(asked AND title != '', coalesce(topic_name, 'Other'), NULL) AS topic,
       if(topic IS NULL, NULL, coalesce('The title mentions "' || keyword || '".', 'No topic fits.')) AS reasoning,
       topic_name IS NOT NULL AS in_taxonomy,
       if(asked, 'ok', 'no_taxonomy') AS status
FROM pages LEFT JOIN keywords ON site = domain AND title != '' AND contains(lower(title), keyword)
QUALIFY row_number() OVER (PARTITION BY domain, url ORDER BY topic_name) <= 3
