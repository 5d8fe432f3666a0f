SELECT 'minute_stats' AS table_name, count(*) AS row_count,
       coalesce(sum(transactions), 0)::BIGINT AS offers,
       coalesce(sum(revenue), 0)::DOUBLE AS amount,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM {minute_stats}
UNION ALL
SELECT 'hourly_trends', count(*), coalesce(sum(transactions_count), 0)::BIGINT,
       coalesce(sum(total_revenue), 0), min(date + to_hours(hour)), max(date + to_hours(hour))
FROM {hourly_trends}
UNION ALL
SELECT 'anomalies', count(*), count(*), coalesce(sum(price), 0),
       date_trunc('second', min(timestamp)), date_trunc('second', max(timestamp))
FROM {cleaned_anomalies}
