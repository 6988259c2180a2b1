-- Every visit in the browser exports.
SELECT file_id, account_id,
       make_timestamp(try_cast(visit ->> 'time_usec' AS BIGINT)) AS datetime,
       visit ->> 'title' AS title, visit ->> 'url' AS url,
       visit ->> 'page_transition_qualifier' AS page_transition_qualifier,
       visit ->> 'favicon_url' AS favicon_url, visit ->> 'client_id' AS client_id
FROM (SELECT file_id, account_id, unnest(history) AS visit FROM {{export_histories}})
