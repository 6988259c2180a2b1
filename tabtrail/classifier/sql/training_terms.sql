-- The words and word pairs of each training row's title.
SELECT domain, title, regexp_extract_all(lower(title), '[\pL\pN_]{2,}') AS words,
       words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word) AS terms
FROM {{training_rows}}
