SELECT counter,
       CASE WHEN payload_kind <> 'record' THEN NULL
            WHEN marketplace <> '' THEN marketplace
            WHEN product_id <> '' THEN product_id END AS routing_key
FROM {outbox_records}
