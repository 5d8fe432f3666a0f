SELECT row_id,
       regexp_replace(record_id, '[^\t-\r -~А-яЁё]', '', 'g') AS record_id,
       regexp_replace(product_id, '[^\t-\r -~А-яЁё]', '', 'g') AS product_id,
       regexp_replace(product_name, '[^\t-\r -~А-яЁё]', '', 'g') AS product_name,
       regexp_replace(category, '[^\t-\r -~А-яЁё]', '', 'g') AS category,
       price_rub, stock, seller_rating, event_ts,
       regexp_replace(marketplace, '[^\t-\r -~А-яЁё]', '', 'g') AS marketplace,
       regexp_replace(session_id, '[^\t-\r -~А-яЁё]', '', 'g') AS session_id,
       regexp_replace(user_region, '[^\t-\r -~А-яЁё]', '', 'g') AS user_region,
       regexp_replace(data_quality, '[^\t-\r -~А-яЁё]', '', 'g') AS data_quality
FROM {archived_offers}
