SELECT message_id,
       CASE WHEN data_quality IS NULL THEN 'rejected'
            WHEN data_quality = 'normal' THEN 'normal'
            ELSE 'anomalous' END AS route,
       CASE WHEN data_quality IS NULL THEN coalesce(defect, 'no_label') END AS reason,
       record_id, data_quality
FROM {parsed_messages}
