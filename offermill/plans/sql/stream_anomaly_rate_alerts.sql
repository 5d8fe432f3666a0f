WITH windowed AS (
    SELECT date_trunc('minute', broker_ts) - to_minutes(unnest(range(5))) AS window_start,
           data_quality IS DISTINCT FROM 'normal' AS bad
    FROM {parsed_messages}
)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS messages,
       count(*) FILTER (bad) AS bad_messages, bad_messages / messages AS bad_share
FROM windowed
WHERE window_start
      <= (SELECT max(broker_ts AT TIME ZONE 'UTC') FROM topic_messages) - INTERVAL 10 MINUTES
GROUP BY window_start
HAVING messages >= 20 AND bad_messages > messages * 0.3
