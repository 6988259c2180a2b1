-- Each browser export with the JSON type of its content and its history array, if it has one.
SELECT file_id, account_id, content,
       json_type(try_cast(content AS JSON)) AS kind,
       json_extract(try_cast(content AS JSON), '$."Browser History"') AS member,
       if(json_type(member) = 'ARRAY', json_extract(member, '$[*]'), NULL) AS history
FROM browser_exports
