-- Every archived offer with its nine value checks.
SELECT *, NOT (incomplete OR bad_price OR unknown_product OR too_dear OR future_time
               OR stray_quotes OR hostile_text OR control_chars OR copied) AS valid
FROM (
    SELECT row_id, data_quality, price_rub,
           record_id IS NULL OR o.product_id IS NULL OR o.product_name IS NULL
               OR o.category IS NULL OR price_rub IS NULL OR stock IS NULL
               OR seller_rating IS NULL OR event_ts IS NULL OR marketplace IS NULL
               OR session_id IS NULL OR user_region IS NULL AS incomplete,
           (price_rub <= 0) IS TRUE AS bad_price,
           o.product_id IS NOT NULL AND c.product_id IS NULL AS unknown_product,
           (price_rub > c.price_range[2] * 1.05) IS TRUE AS too_dear,
           (event_ts > received_at + INTERVAL 120 SECONDS) IS TRUE AS future_time,
           (o.product_name LIKE '%"' OR o.category LIKE '%"' OR user_region LIKE '%"') IS TRUE
               AS stray_quotes,
           len(list_filter(
               [o.product_id, o.product_name, o.category, marketplace, session_id, user_region],
               lambda text: regexp_matches(text, ''';|'' [oO][rR]|<[sS][cC][rR][iI][pP][tT]')
           )) > 0 AS hostile_text,
           regexp_matches(o.product_name, '[\x00-\x1F]') IS TRUE AS control_chars,
           ends_with(record_id, '_dup') IS TRUE AS copied
    FROM {archived_offers} o
    LEFT JOIN product_catalog c ON c.product_id = o.product_id
)
