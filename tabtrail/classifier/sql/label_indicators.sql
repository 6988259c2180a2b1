-- One row per training row and label of its site.
WITH training AS (
    FROM {{training_rows}}
), labels AS (
    SELECT domain, list_sort(list_distinct(flatten(list(topics)))) AS names
    FROM training
    GROUP BY ALL
), cells AS (
    SELECT *, unnest(names) AS label FROM training JOIN labels USING (domain)
)
SELECT domain, url, title, label, (list_position(names, label) - 1)::BIGINT AS label_index,
       list_contains(topics, label)::BIGINT AS indicator
FROM cells
