WITH products AS (
    SELECT event_ts::DATE AS date, category, product_id,
           sum(price_rub)::BIGINT AS revenue, count(*) AS transactions
    FROM {archived_offers}
    WHERE data_quality = 'normal'
      AND event_ts IS NOT NULL AND product_id IS NOT NULL AND price_rub IS NOT NULL
    GROUP BY ALL
)
SELECT date, category,
       row_number() OVER (PARTITION BY date, category ORDER BY revenue DESC, product_id)::INTEGER
           AS place,
       product_id, revenue, transactions,
       revenue / nullif(sum(revenue) OVER (PARTITION BY date, category), 0) AS revenue_share
FROM products
QUALIFY place <= 10
