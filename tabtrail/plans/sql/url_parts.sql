-- Host, path levels and prefixes of each distinct URL.
WITH after_scheme AS (
    SELECT DISTINCT url,
           CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*:')
                THEN regexp_extract(url, '^[^:]*:([^?#]*)', 1) END AS rest
    FROM raw_history
), split AS (
    SELECT url,
           string_split(regexp_extract(rest, '^//([^/]*)', 1), '@')[-1] AS address,
           nullif(regexp_extract(address, '^(\[[^\]]*\]|[^:]*)', 1), '') AS host,
           string_split(regexp_replace(rest, '^(//[^/]*)?/?', '') || '/////', '/') AS segments
    FROM after_scheme
)
SELECT url, host AS path_level_1,
       segments[1] AS path_level_2, segments[2] AS path_level_3, segments[3] AS path_level_4,
       segments[4] AS path_level_5, segments[5] AS path_level_6,
       host AS domain_depth_1,
       domain_depth_1 || '/' || segments[1] AS domain_depth_2,
       domain_depth_2 || '/' || segments[2] AS domain_depth_3
FROM split
