WITH offers AS (
    SELECT * FROM {archived_offers} WHERE product_id IS NOT NULL AND event_ts IS NOT NULL
), damaged AS (
    SELECT * FROM offers WHERE price_rub IS NULL OR data_quality IN ('negative_price', 'huge_price')
), good AS (
    SELECT * FROM offers
    WHERE data_quality = 'normal' AND price_rub > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, event_ts)
)
SELECT d.row_id, d.product_id, d.event_ts, g.row_id AS source_row_id, g.price_rub AS filled_price,
       (epoch_us(d.event_ts) - epoch_us(g.event_ts)) / 1e6 AS age_seconds
FROM damaged d
ASOF LEFT JOIN good g ON g.product_id = d.product_id AND g.event_ts <= d.event_ts
