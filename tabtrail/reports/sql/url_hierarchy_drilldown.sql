-- The tree of hosts and their first two path levels.
WITH placed AS (
    SELECT account_id, url, unnest(range(1, 4)) AS depth,
           unnest([domain_depth_1, domain_depth_2, domain_depth_3]) AS node,
           unnest([NULL, domain_depth_1, domain_depth_2]) AS parent
    FROM raw_history JOIN {{url_parts}} USING (url)
    WHERE domain_depth_1 IS NOT NULL
)
SELECT depth, node, parent, count(*) AS visits, count(DISTINCT url) AS urls,
       count(DISTINCT account_id) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY depth, parent) AS share_of_parent
FROM placed
GROUP BY depth, node, parent
