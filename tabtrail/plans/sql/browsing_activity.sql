-- The fact table with all visits taken as one account's.
WITH raw_history AS (SELECT * REPLACE (0 AS account_id) FROM main.raw_history)
SELECT * EXCLUDE (account_id) FROM {{account_browsing_activity}}
