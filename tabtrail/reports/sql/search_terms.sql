-- The decoded q parameter of every search visit.
WITH encoded AS (
    SELECT account_id, datetime,
           list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'),
                       lambda piece: starts_with(piece, 'q='))[1][3:] AS text
    FROM raw_history
), decoded AS (
    SELECT *, try(decode(unhex(array_to_string(list_transform(
               regexp_extract_all(replace(text, '+', ' '), '%[0-9a-fA-F]{2}|%|[^%]+'),
               lambda piece: if(piece[1] = '%' AND piece != '%', piece[2:], hex(piece))
           ), '')))) AS plain
    FROM encoded
)
SELECT trim(regexp_replace(lower(plain), '[\s\pZ]+', ' ', 'g')) AS term, count(*) AS searches,
       count(DISTINCT account_id) AS accounts, min(datetime) AS first_at, max(datetime) AS last_at
FROM decoded
WHERE term != ''
GROUP BY ALL
