SELECT row_id, base_id, count(*) OVER offer - 1 AS copies,
       * EXCLUDE (row_id, base_id, batch_id, received_at)
FROM (SELECT *, regexp_replace(record_id, '_dup\z', '') AS base_id FROM {archived_offers})
WINDOW offer AS (PARTITION BY base_id, CASE WHEN base_id IS NULL THEN row_id END)
QUALIFY row_number() OVER (offer ORDER BY record_id <> base_id, received_at, row_id) = 1
