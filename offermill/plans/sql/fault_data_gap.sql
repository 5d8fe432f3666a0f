SELECT * REPLACE (clock AT TIME ZONE 'UTC' AS clock, event_ts AT TIME ZONE 'UTC' AS event_ts)
FROM base_offers
WHERE counter % 1000 <> 0
