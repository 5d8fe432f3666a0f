WITH messages AS {parsed_messages}
SELECT c.message_id AS copy_message_id, o.message_id AS original_message_id, o.record_id,
       (epoch_us(c.broker_ts) - epoch_us(o.broker_ts)) / 1e6 AS lag_seconds
FROM messages c
JOIN messages o ON c.record_id = o.record_id || '_dup'
WHERE c.data_quality = 'duplicate' AND o.data_quality = 'normal' AND abs(lag_seconds) <= 300
