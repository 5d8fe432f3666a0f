SELECT * EXCLUDE (batch_id, received_at)
         REPLACE (coalesce(price_rub, 0) AS price_rub,
                  coalesce(stock, 0) AS stock,
                  coalesce(seller_rating, 0) AS seller_rating)
FROM {archived_offers}
