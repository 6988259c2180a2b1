-- Each account's visits that were loaded more than a day behind an earlier one.
WITH lagged AS (
    SELECT account_id, datetime,
           epoch_us(max(datetime) OVER (PARTITION BY account_id ORDER BY id)) - epoch_us(datetime)
               AS micros
    FROM raw_history
    WHERE datetime IS NOT NULL
)
SELECT account_id, count(*) AS visits, count(*) FILTER (micros > 86400e6) AS late_visits,
       max(micros) // 1000000 AS longest_lag_seconds,
       min(datetime) FILTER (micros > 86400e6) AS earliest_late_visit
FROM lagged
GROUP BY ALL
