-- One row per site and pattern that marks its feed URLs.
SELECT domain, regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS pattern
FROM (SELECT domain, unnest(string_split(scrolling_urls, ',')) AS piece FROM site_settings)
WHERE pattern != ''
