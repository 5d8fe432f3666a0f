WITH offers AS (
    SELECT *, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS minute_end,
           broker_ts::DATE = (SELECT min(broker_ts AT TIME ZONE 'UTC')::DATE FROM topic_messages)
               AS in_first_run
    FROM {counted_messages}
), judged AS (
    SELECT *, (minute_end <= max(timestamp) FILTER (in_first_run) OVER () - INTERVAL 5 MINUTES)
                  IS TRUE AS closed_in_first_run
    FROM offers
)
SELECT minute_end - INTERVAL 1 MINUTE AS event_time, category, marketplace,
       count(*) AS transactions, coalesce(sum(price_rub), 0)::BIGINT AS revenue,
       CASE WHEN closed_in_first_run THEN 1 ELSE 2 END AS stored_in_run
FROM judged
WHERE minute_end <= newest - INTERVAL 5 MINUTES AND (in_first_run OR NOT closed_in_first_run)
GROUP BY ALL
