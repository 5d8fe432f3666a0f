WITH deliveries AS (
    SELECT batch_id,
           count(*) FILTER (data_quality <> 'normal') AS anomalies,
           count(*) FILTER (data_quality IS NULL) AS rejects,
           count(DISTINCT (date_trunc('minute', event_ts), category, marketplace))
               FILTER (data_quality = 'normal' AND event_ts IS NOT NULL) AS minute_stats,
           count(DISTINCT (date_trunc('hour', event_ts), category))
               FILTER (data_quality = 'normal' AND event_ts IS NOT NULL) AS hourly_trends
    FROM {archived_offers}
    GROUP BY batch_id
)
SELECT * FROM deliveries
UNPIVOT (row_count FOR target_table IN (anomalies, rejects, minute_stats, hourly_trends))
