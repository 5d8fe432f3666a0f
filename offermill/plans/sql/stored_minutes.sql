-- The minute table with its times as UTC clock readings.
SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time) FROM minute_store
