WITH lags AS (
    SELECT price_rub,
           epoch_us(max(timestamp) OVER (ORDER BY broker_ts, message_id)) - epoch_us(timestamp)
               AS lag
    FROM {counted_messages}
)
SELECT delay_minutes, count(lag) AS late_offers,
       count(lag) / greatest((SELECT count(*) FROM lags), 1) AS late_share,
       coalesce(sum(price_rub), 0)::BIGINT AS late_revenue
FROM (SELECT unnest([0, 1, 2, 5, 15, 60, 120, 1440]) AS delay_minutes)
LEFT JOIN lags ON lag > delay_minutes * 60000000::BIGINT
GROUP BY delay_minutes
