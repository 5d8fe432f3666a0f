WITH stored AS (
    SELECT * EXCLUDE (line_id) FROM {stored_minutes}
), fresh AS (
    SELECT date_trunc('minute', event_ts) AS event_time,
           regexp_replace(category, '[^\t-\r -~А-яЁё]', '', 'g') AS category,
           regexp_replace(marketplace, '[^\t-\r -~А-яЁё]', '', 'g') AS marketplace,
           count(*) AS transactions, coalesce(sum(price_rub), 0)::DOUBLE AS revenue,
           coalesce(avg(price_rub), 0) AS avg_price, 0::BIGINT AS anomalies_count
    FROM {archived_offers}
    WHERE data_quality = 'normal' AND event_ts IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, 'kept' AS origin FROM stored s
WHERE NOT EXISTS (
    SELECT 1 FROM fresh f
    WHERE f.event_time = s.event_time AND f.category IS NOT DISTINCT FROM s.category
      AND f.marketplace IS NOT DISTINCT FROM s.marketplace)
UNION ALL
SELECT *, CASE WHEN EXISTS (
    SELECT 1 FROM stored s
    WHERE f.event_time = s.event_time AND f.category IS NOT DISTINCT FROM s.category
      AND f.marketplace IS NOT DISTINCT FROM s.marketplace) THEN 'replaced' ELSE 'inserted' END
FROM fresh f
