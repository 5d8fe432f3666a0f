SELECT row_id, refused_column IS NULL AS stored, refused_column
FROM (
    SELECT row_id,
           CASE WHEN timestamp IS NULL OR timestamp < TIMESTAMP '1970-01-01'
                     OR timestamp >= TIMESTAMP '2106-02-07 06:28:16' THEN 'timestamp'
                WHEN product_name IS NULL THEN 'product_name'
                WHEN category IS NULL THEN 'category' END AS refused_column
    FROM {cleaned_anomalies}
)
