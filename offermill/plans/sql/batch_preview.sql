SELECT batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY timestamp NULLS LAST, row_id)::INTEGER
           AS place,
       * EXCLUDE (batch_id)
FROM {cleaned_anomalies}
QUALIFY place <= 2
