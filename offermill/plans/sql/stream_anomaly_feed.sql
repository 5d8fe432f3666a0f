SELECT date_trunc('second', timestamp) AS timestamp,
       regexp_replace(anomaly_type, '[^\t-\r -~А-яЁё]', '', 'g') AS anomaly_type,
       regexp_replace(product_name, '[^\t-\r -~А-яЁё]', '', 'g') AS product_name,
       coalesce(price, 0)::DOUBLE AS price,
       regexp_replace(category, '[^\t-\r -~А-яЁё]', '', 'g') AS category
FROM {anomaly_feed}
