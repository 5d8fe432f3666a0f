SELECT * EXCLUDE (payload_kind, raw_bytes) REPLACE (decode(product_name, 'ignore') AS product_name)
FROM {outbox_records}
WHERE payload_kind = 'record'
