SELECT date_trunc('minute', timestamp) AS event_time,
       regexp_replace(m.category, '[^\t-\r -~А-яЁё]', '', 'g') AS category,
       regexp_replace(m.marketplace, '[^\t-\r -~А-яЁё]', '', 'g') AS marketplace,
       count(*) AS transactions, coalesce(sum(price_rub), 0)::DOUBLE AS revenue,
       coalesce(avg(price_rub), 0) AS avg_price, 0::BIGINT AS anomalies_count
FROM {counted_messages} m
WHERE event_time + INTERVAL 1 MINUTE <= newest - INTERVAL 5 MINUTES
GROUP BY event_time, m.category, m.marketplace
