-- Each account's kinds of gap by part of the day.
WITH kinds AS (
    SELECT account_id, time_of_day,
           CASE WHEN gap <= 60 THEN 'Quick Switching'
                WHEN gap <= 12000 THEN 'Sustained Engagement'
                ELSE 'Session Break' END AS attention_span,
           count(*) AS visits, median(gap)::DOUBLE AS median_gap_seconds
    FROM {{account_timeline}} JOIN {{time_enrichment}} USING (id)
    WHERE url IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, time_of_day, attention_span, visits,
       visits / sum(visits) OVER (PARTITION BY account_id, time_of_day) AS share, median_gap_seconds
FROM kinds
