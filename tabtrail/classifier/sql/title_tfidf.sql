-- The unit-length vector of each distinct training title.
WITH titles AS (
    SELECT DISTINCT * FROM {{training_terms}}
), products AS (
    SELECT domain, title, term, sum(idf) AS product
    FROM (SELECT domain, title, unnest(terms) AS term FROM titles)
    JOIN {{title_vocabulary}} USING (domain, term)
    GROUP BY ALL
)
SELECT domain, title, term,
       product / sqrt(sum(product * product) OVER (PARTITION BY domain, title)) AS weight
FROM products
