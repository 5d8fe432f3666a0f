-- The archive with its times as UTC clock readings.
SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at,
                  event_ts AT TIME ZONE 'UTC' AS event_ts)
FROM offer_archive
