-- The normal offers of the topic that have an event time, each with the greatest of those times.
SELECT *, max(timestamp) OVER () AS newest
FROM {parsed_messages}
WHERE data_quality = 'normal' AND timestamp IS NOT NULL
