-- Weekday, hour and part of the day of each visit.
SELECT id, dayofweek(datetime) AS day_of_week, hour(datetime) AS hour_of_day,
       coalesce(part, 'Night') AS time_of_day
FROM raw_history
LEFT JOIN (VALUES ('Morning', 7, 11), ('Lunch', 12, 14), ('Afternoon', 15, 18), ('Evening', 19, 23))
    AS parts (part, first, last) ON hour(datetime) BETWEEN first AND last
