SELECT event_ts::DATE AS date, hour(event_ts)::INTEGER AS hour, category,
       avg(price_rub) AS avg_price, sum(price_rub)::BIGINT AS total_revenue,
       count(*) AS transactions_count, count(DISTINCT session_id) AS unique_sessions
FROM {archived_offers}
WHERE data_quality = 'normal' AND event_ts IS NOT NULL
GROUP BY ALL
