SELECT product_id, marketplace, message_id, timestamp, price_rub, stock, seller_rating
FROM {counted_messages}
WHERE product_id IS NOT NULL AND marketplace IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, marketplace
                           ORDER BY timestamp DESC, message_id DESC) = 1
