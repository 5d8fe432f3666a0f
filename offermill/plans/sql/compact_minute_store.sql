SELECT event_time, category, marketplace, sum(transactions)::BIGINT AS transactions,
       sum(revenue) AS revenue,
       coalesce(sum(avg_price * transactions) / nullif(sum(transactions), 0), 0) AS avg_price,
       sum(anomalies_count)::BIGINT AS anomalies_count, count(*) AS lines
FROM (SELECT DISTINCT ON (line_id) * FROM {stored_minutes})
GROUP BY event_time, category, marketplace
