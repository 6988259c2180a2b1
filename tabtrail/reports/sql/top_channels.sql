-- Each account's ten most watched channels.
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, channel) AS place,
       channel, count(*) AS watches, count(DISTINCT url) AS videos,
       max(watched_at) AS last_watched_at
FROM {{video_watches}}
WHERE channel != 'Unknown'
GROUP BY account_id, channel
QUALIFY place <= 10
