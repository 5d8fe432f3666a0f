SELECT counter, clock AT TIME ZONE 'UTC' AS clock,
       row_number() OVER (ORDER BY counter) AS emitted_no
FROM offer_slots
WHERE counter % 1000 <> 0
QUALIFY emitted_no <= 1000
