SELECT message_id, defect IS NULL AS readable, * EXCLUDE (message_id, broker_ts, defect, body)
FROM {parsed_messages}
