SELECT timestamp, data_quality AS anomaly_type, product_name, price_rub AS price, category
FROM {parsed_messages}
WHERE data_quality <> 'normal'
