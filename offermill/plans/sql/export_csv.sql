SELECT nullif(translate(record_id, E',\n', '; '), '') AS record_id,
       nullif(translate(product_id, E',\n', '; '), '') AS product_id,
       nullif(translate(product_name, E',\n', '; '), '') AS product_name,
       nullif(translate(category, E',\n', '; '), '') AS category,
       price_rub, stock, seller_rating,
       nullif(translate(timestamp, E',\n', '; '), '') AS timestamp,
       nullif(translate(marketplace, E',\n', '; '), '') AS marketplace,
       nullif(translate(session_id, E',\n', '; '), '') AS session_id,
       nullif(translate(user_region, E',\n', '; '), '') AS user_region,
       nullif(translate(data_quality, E',\n', '; '), '') AS data_quality
FROM {export_parquet}
