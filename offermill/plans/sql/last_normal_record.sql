WITH linked AS (
    SELECT row_id,
           lag(CASE WHEN data_quality = 'normal' THEN row_id END IGNORE NULLS)
               OVER (ORDER BY received_at, row_id) AS last_row_id
    FROM offer_archive
)
SELECT linked.*, o.record_id AS last_record_id, o.product_id AS last_product_id,
       o.price_rub AS last_price_rub, o.event_ts AS last_event_ts
FROM linked
LEFT JOIN {archived_offers} o ON o.row_id = linked.last_row_id
