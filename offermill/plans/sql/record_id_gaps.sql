WITH seen AS (
    SELECT DISTINCT try_cast(record_id[5:] AS BIGINT) AS n
    FROM {parsed_messages}
    WHERE regexp_full_match(record_id, 'rec_[0-9]{1,18}')
)
SELECT n + 1 AS first_missing, next - 1 AS last_missing, next - n - 1 AS missing,
       (next - 1) // 1000 - n // 1000 AS planned
FROM (SELECT n, lead(n) OVER (ORDER BY n) AS next FROM seen)
WHERE next > n + 1
