SELECT date_trunc('minute', event_ts) AS event_time, category, marketplace,
       count(*) FILTER (data_quality = 'normal') AS transactions,
       coalesce(sum(price_rub) FILTER (data_quality = 'normal'), 0)::DOUBLE AS revenue,
       coalesce(avg(price_rub) FILTER (data_quality = 'normal'), 0) AS avg_price,
       count(*) FILTER (data_quality <> 'normal') AS anomalies_count
FROM {archived_offers}
WHERE data_quality IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
