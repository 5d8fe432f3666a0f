-- The archive's anomalies with storable text and 0 for a missing price.
SELECT row_id, batch_id, event_ts AS timestamp,
       regexp_replace(data_quality, '[^\t-\r -~А-яЁё]', '', 'g') AS anomaly_type,
       regexp_replace(product_name, '[^\t-\r -~А-яЁё]', '', 'g') AS product_name,
       coalesce(price_rub, 0) AS price,
       regexp_replace(category, '[^\t-\r -~А-яЁё]', '', 'g') AS category
FROM {archived_offers}
WHERE data_quality <> 'normal'
