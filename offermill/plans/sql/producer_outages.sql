WITH sends AS {logged_sends}, pauses AS (
    SELECT run_id, counter AS last_counter, sent_at AS paused_at,
           lead(sent_at) OVER (PARTITION BY run_id ORDER BY sent_at, counter) AS resumed_at
    FROM sends
    WHERE ok
    QUALIFY resumed_at >= paused_at + INTERVAL 2 SECONDS
)
SELECT *, (epoch_us(resumed_at) - epoch_us(paused_at)) / 1e6 AS pause_seconds,
       (SELECT count(*) FROM sends s
        WHERE NOT s.ok AND s.run_id = p.run_id
          AND s.sent_at > p.paused_at AND s.sent_at < p.resumed_at) AS failed_sends
FROM pauses p
