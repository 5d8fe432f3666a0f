SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY sent_at, counter) AS total_sent,
       counter, sent_at,
       coalesce(total_sent / nullif((epoch_us(sent_at) - epoch_us(started_at)) / 1e6, 0), 0)
           AS per_second
FROM (SELECT *, min(sent_at) OVER (PARTITION BY run_id) AS started_at FROM {logged_sends})
WHERE ok
QUALIFY total_sent % 100 = 0
