SELECT run_id, count(*) FILTER (ok) AS sent, count(*) FILTER (NOT ok) AS failed,
       min(sent_at) AS started_at, max(sent_at) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
       coalesce(sent / nullif(elapsed_seconds, 0), 0) AS per_second,
       sent / greatest(elapsed_seconds / 60, 1) AS per_minute
FROM {logged_sends}
GROUP BY run_id
