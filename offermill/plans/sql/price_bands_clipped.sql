WITH RECURSIVE survivors AS (
    SELECT product_id, price_rub, 0 AS pass
    FROM offer_archive WHERE product_id IS NOT NULL AND price_rub > 0
    UNION ALL
    SELECT product_id, price_rub, pass + 1
    FROM survivors
    WHERE pass < 20
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY abs(ln(price_rub) - avg(ln(price_rub)) OVER product)
            <= 3 * stddev_pop(ln(price_rub)) OVER product + 1e-9
), passes AS (
    SELECT product_id, pass, count(*) AS n, min(price_rub) AS low, max(price_rub) AS high,
           exp(avg(ln(price_rub))) AS typical
    FROM survivors
    GROUP BY ALL
)
SELECT product_id, min(n) AS kept, max(n) - min(n) AS dropped,
       (count(DISTINCT n) - 1)::INTEGER AS rounds, max(low) AS low_price, min(high) AS high_price,
       arg_max(typical, pass) AS typical_price
FROM passes
GROUP BY product_id
