WITH sends AS (
    SELECT record_id, count(*) FILTER (ok) AS good, count(*) FILTER (NOT ok) AS bad
    FROM {logged_sends} WHERE record_id IS NOT NULL GROUP BY record_id
), arrivals AS (
    SELECT record_id, count(*) AS n
    FROM {parsed_messages} WHERE record_id IS NOT NULL GROUP BY record_id
)
SELECT record_id, coalesce(good, 0) AS acknowledged, coalesce(bad, 0) AS failed,
       coalesce(n, 0) AS received,
       CASE WHEN received < acknowledged THEN 'lost'
            WHEN good IS NULL THEN 'unlogged'
            WHEN received <= acknowledged + failed THEN 'arrived_despite_error'
            ELSE 'redelivered' END AS finding
FROM sends FULL JOIN arrivals USING (record_id)
WHERE received <> acknowledged
