WITH cells AS (
    SELECT 'product_id' AS field_name, product_id AS value FROM offer_archive
    UNION ALL SELECT 'marketplace', marketplace FROM offer_archive
    UNION ALL SELECT 'session_id', session_id FROM offer_archive
), counts AS (
    SELECT field_name, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY field_name) AS total
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY field_name, value
)
SELECT field_name, coalesce(sum(n), 0)::BIGINT AS total,
       coalesce(list(value ORDER BY value) FILTER (n * 100 >= total), []) AS frequent_values,
       coalesce(list(n ORDER BY value) FILTER (n * 100 >= total), []) AS estimated_rows
FROM (VALUES ('product_id'), ('marketplace'), ('session_id')) fields (field_name)
LEFT JOIN counts USING (field_name)
GROUP BY field_name
