-- The watch history in its CSV layout.
SELECT * EXCLUDE (activity_at) FROM {{video_records}}
