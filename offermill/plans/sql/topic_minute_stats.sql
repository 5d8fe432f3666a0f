SELECT date_trunc('minute', timestamp) AS event_time, category, marketplace,
       count(*) AS transactions, sum(price_rub)::BIGINT AS revenue, avg(price_rub) AS avg_price
FROM {counted_messages}
GROUP BY ALL
