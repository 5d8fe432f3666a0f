-- The outbox with flat fields, absent ones as null, and the name and raw payload still as bytes.
SELECT counter, payload_kind, coalesce(raw_bytes, ''::BLOB) AS raw_bytes,
       CASE WHEN 'record_id' NOT IN absent THEN offer.record_id END AS record_id,
       CASE WHEN 'product_id' NOT IN absent THEN offer.product_id END AS product_id,
       CASE WHEN 'product_name' NOT IN absent THEN offer.product_name END AS product_name,
       CASE WHEN 'category' NOT IN absent THEN offer.category END AS category,
       CASE WHEN 'price_rub' NOT IN absent THEN offer.price_rub END AS price_rub,
       CASE WHEN 'stock' NOT IN absent THEN offer.stock END AS stock,
       CASE WHEN 'seller_rating' NOT IN absent THEN offer.seller_rating END AS seller_rating,
       CASE WHEN 'timestamp' NOT IN absent THEN offer.timestamp END AS timestamp,
       CASE WHEN 'marketplace' NOT IN absent THEN offer.marketplace END AS marketplace,
       CASE WHEN 'session_id' NOT IN absent THEN offer.session_id END AS session_id,
       CASE WHEN 'user_region' NOT IN absent THEN offer.user_region END AS user_region,
       CASE WHEN 'data_quality' NOT IN absent THEN offer.data_quality END AS data_quality,
       CASE WHEN '_metadata' NOT IN absent THEN offer._metadata.generation_time END
           AS generation_time,
       CASE WHEN '_metadata' NOT IN absent THEN offer._metadata.version END AS version
FROM (
    SELECT *, list_filter(coalesce(absent_fields, []), lambda name: name IS NOT NULL) AS absent
    FROM outbox
)
