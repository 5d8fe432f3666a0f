SELECT 'minute_stats' AS table_name, count(*) AS row_count,
       coalesce(sum(transactions), 0)::BIGINT AS offers, coalesce(sum(revenue), 0) AS amount,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM {stream_minute_stats}
UNION ALL
SELECT 'hourly_trends', count(DISTINCT (start, category)), count(*), coalesce(sum(price_rub), 0),
       min(start), max(start)
FROM (SELECT *, date_trunc('hour', timestamp) AS start FROM {counted_messages})
WHERE start + INTERVAL 1 HOUR <= newest - INTERVAL 2 HOURS
UNION ALL
SELECT 'anomalies', count(*), count(*), coalesce(sum(price), 0), min(timestamp), max(timestamp)
FROM {stream_anomaly_feed}
