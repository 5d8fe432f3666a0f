WITH minutes AS (
    SELECT msg_key, date_trunc('minute', broker_ts AT TIME ZONE 'UTC') AS minute, count(*) AS n,
           sum(coalesce(octet_length(msg_value), 0)) AS bytes
    FROM topic_messages
    GROUP BY ALL
)
SELECT msg_key, sum(n)::BIGINT AS messages,
       messages / (SELECT count(*) FROM topic_messages) AS share,
       sum(bytes)::BIGINT AS value_bytes,
       first(minute ORDER BY n DESC, minute) AS peak_minute, max(n) AS peak_messages
FROM minutes
GROUP BY msg_key
