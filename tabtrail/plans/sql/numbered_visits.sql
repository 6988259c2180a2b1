-- The rows of "visits", which the enclosing statement defines, with ids from 1 and a domain.
SELECT row_number() OVER (
           ORDER BY datetime, title, url, page_transition_qualifier, favicon_url, client_id,
                    account_id
       ) AS id,
       visits.*,
       regexp_replace(lower(path_level_1), '^www\.', '') AS domain
FROM visits
LEFT JOIN (WITH raw_history AS (FROM visits) FROM {{url_parts}}) USING (url)
