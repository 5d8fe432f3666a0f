WITH repaired AS (
    SELECT o AS before, o.* EXCLUDE (batch_id, received_at) REPLACE (
        CASE data_quality
            WHEN 'extra_quotes' THEN regexp_replace(o.product_name, '(?s)^"(.*)"$|""$', '\1')
            WHEN 'encoding_problem' THEN coalesce(c.product_name, o.product_name)
            WHEN 'missing_fields' THEN coalesce(o.product_name, c.product_name)
            ELSE o.product_name END AS product_name,
        CASE data_quality
            WHEN 'extra_quotes' THEN regexp_replace(o.category, '(?s)^"(.*)"$|""$', '\1')
            WHEN 'missing_fields' THEN coalesce(o.category, c.category)
            ELSE o.category END AS category,
        CASE data_quality
            WHEN 'extra_quotes' THEN regexp_replace(user_region, '(?s)^"(.*)"$|""$', '\1')
            ELSE user_region END AS user_region,
        CASE data_quality WHEN 'negative_price' THEN abs(price_rub::BIGINT) ELSE price_rub END
            AS price_rub,
        CASE data_quality WHEN 'future_timestamp' THEN received_at ELSE event_ts END AS event_ts)
    FROM {archived_offers} o
    LEFT JOIN product_catalog c ON c.product_id = o.product_id
    WHERE data_quality IN ('negative_price', 'future_timestamp', 'extra_quotes',
                           'encoding_problem', 'missing_fields')
)
SELECT * EXCLUDE (before),
       product_name IS DISTINCT FROM before.product_name
           OR category IS DISTINCT FROM before.category
           OR user_region IS DISTINCT FROM before.user_region
           OR price_rub IS DISTINCT FROM before.price_rub
           OR event_ts IS DISTINCT FROM before.event_ts AS changed
FROM repaired
