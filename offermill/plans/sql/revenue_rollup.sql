SELECT CASE grouping(date, category, marketplace)
           WHEN 0 THEN 'marketplace' WHEN 1 THEN 'category' WHEN 3 THEN 'day' ELSE 'total'
       END AS level,
       date, category, marketplace,
       sum(transactions)::BIGINT AS transactions, sum(revenue) AS revenue,
       sum(revenue) / nullif(sum(transactions), 0) AS revenue_per_transaction,
       count(DISTINCT event_time) AS active_minutes
FROM (SELECT DISTINCT *, event_time::DATE AS date FROM {stored_minutes})
GROUP BY ROLLUP (date, category, marketplace)
HAVING count(*) > 0
