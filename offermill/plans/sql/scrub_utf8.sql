SELECT counter, payload_kind, decode(source, 'ignore') AS clean_text,
       coalesce(octet_length(source) - strlen(clean_text), 0)::INTEGER AS dropped_bytes
FROM (
    SELECT *, CASE payload_kind WHEN 'record' THEN product_name WHEN 'text' THEN raw_bytes END
                  AS source
    FROM {outbox_records}
)
