-- The analytics records in their CSV layout.
SELECT * EXCLUDE (activity_at) FROM {{analytics_records}}
