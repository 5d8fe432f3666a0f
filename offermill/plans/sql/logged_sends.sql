-- Each entry of the delivery log once, with its time as a UTC clock reading.
SELECT DISTINCT * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at) FROM delivery_log
