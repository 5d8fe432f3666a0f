WITH objects AS (
    SELECT message_id, body FROM {parsed_messages} WHERE defect IS NULL
), declared_fields AS (
    SELECT unnest(['record_id', 'product_id', 'product_name', 'category', 'price_rub', 'stock',
                   'seller_rating', 'timestamp', 'marketplace', 'session_id', 'user_region',
                   'data_quality']) AS field_name
), members AS (
    SELECT message_id, unnest(json_keys(body)) AS field_name,
           unnest(json_type(body, '$.*')) AS kind, generate_subscripts(json_keys(body), 1) AS place
    FROM objects
), present AS (
    SELECT field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS messages
    FROM (SELECT field_name, arg_max(kind, place) AS kind
          FROM members GROUP BY message_id, field_name)
    GROUP BY ALL
), absent AS (
    SELECT field_name, 'absent' AS json_type,
           ((SELECT count(*) FROM objects) - coalesce(sum(messages), 0))::BIGINT AS messages
    FROM declared_fields LEFT JOIN present USING (field_name)
    GROUP BY field_name
)
SELECT field_name, json_type, field_name IN (FROM declared_fields) AS declared, messages,
       messages / (SELECT count(*) FROM objects) AS share
FROM (FROM present UNION ALL FROM absent)
WHERE messages > 0
