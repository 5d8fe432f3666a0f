WITH messages AS (
    SELECT time_bucket(INTERVAL 6 HOURS, broker_ts) AS block, price_rub,
           CASE WHEN data_quality = 'normal' THEN timestamp END AS timestamp
    FROM {parsed_messages}
), blocks AS (
    -- What is closed when a block starts was closed by the watermark of the block before it.
    SELECT block,
           max(max(timestamp))
               OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
               - INTERVAL 5 MINUTES AS closed_up_to,
           max(max(timestamp)) OVER () - INTERVAL 5 MINUTES AS last_watermark
    FROM messages
    GROUP BY block
)
SELECT date_trunc('minute', timestamp) AS event_time, count(*) AS transactions,
       coalesce(sum(price_rub), 0)::BIGINT AS revenue
FROM messages JOIN blocks USING (block)
WHERE event_time + INTERVAL 1 MINUTE <= last_watermark
  AND (closed_up_to IS NULL OR event_time + INTERVAL 1 MINUTE > closed_up_to)
GROUP BY event_time
