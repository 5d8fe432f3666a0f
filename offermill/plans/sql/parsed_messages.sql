-- Every message with its defect, if any, and its twelve typed offer fields.
WITH decoded AS (
    SELECT *, try(decode(msg_value)) AS text FROM topic_messages
), judged AS (
    SELECT *,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                WHEN text IS NULL THEN 'not_utf8'
                WHEN NOT json_valid(text) THEN 'not_json_object'
                WHEN json_type(text) <> 'OBJECT' THEN 'not_json_object'
                -- DuckDB forgives a trailing comma; JSON does not.
                WHEN regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
                    THEN 'not_json_object'
           END AS defect
    FROM decoded
), objects AS MATERIALIZED (
    SELECT *, CASE WHEN defect IS NULL THEN text END::JSON AS body FROM judged
)
SELECT message_id, broker_ts, defect, body,
       body ->> 'record_id' AS record_id,
       body ->> 'product_id' AS product_id,
       body ->> 'product_name' AS product_name,
       body ->> 'category' AS category,
       CASE WHEN json_type(body, 'price_rub') LIKE '%INT'
            THEN try_cast(body ->> 'price_rub' AS INTEGER) END AS price_rub,
       CASE WHEN json_type(body, 'stock') LIKE '%INT'
            THEN try_cast(body ->> 'stock' AS INTEGER) END AS stock,
       CASE WHEN json_type(body, 'seller_rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> 'seller_rating')::DOUBLE END AS seller_rating,
       CASE WHEN regexp_full_match(body ->> 'timestamp',
                                   '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(body ->> 'timestamp' AS TIMESTAMP)
            WHEN regexp_full_match(body ->> 'timestamp',
                                   '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]{2,5})')
                THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS timestamp,
       body ->> 'marketplace' AS marketplace,
       body ->> 'session_id' AS session_id,
       body ->> 'user_region' AS user_region,
       body ->> 'data_quality' AS data_quality
FROM (SELECT * REPLACE (broker_ts AT TIME ZONE 'UTC' AS broker_ts) FROM objects)
