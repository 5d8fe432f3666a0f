SELECT date_trunc('minute', event_ts) AS event_time, category, marketplace,
       count(*) AS transactions, sum(price_rub)::BIGINT AS revenue, avg(price_rub) AS avg_price
FROM {archived_offers}
WHERE data_quality = 'normal' AND event_ts IS NOT NULL
GROUP BY ALL
