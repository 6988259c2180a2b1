-- Each site's most frequent terms.
WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no, count(*) OVER (PARTITION BY domain) AS n
    FROM {{training_terms}}
)
SELECT domain, term, count(*) AS term_count, count(DISTINCT row_no) AS doc_count,
       ln((1 + n) / (1 + doc_count)) + 1 AS idf
FROM (SELECT domain, row_no, n, unnest(terms) AS term FROM numbered)
GROUP BY domain, n, term
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY term_count DESC, term) <= 20000
