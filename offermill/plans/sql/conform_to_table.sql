SELECT event_time,
       regexp_replace(category, '[^\t-\r -~А-яЁё]', '', 'g') AS category,
       regexp_replace(marketplace, '[^\t-\r -~А-яЁё]', '', 'g') AS marketplace,
       transactions, coalesce(revenue, 0)::DOUBLE AS revenue, coalesce(avg_price, 0) AS avg_price,
       0::BIGINT AS anomalies_count
FROM {minute_stats}
