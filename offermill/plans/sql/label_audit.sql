SELECT data_quality, check_name, count(*) AS offers, count(*) FILTER (raised) AS flagged,
       flagged / offers AS flagged_share,
       coalesce(sum(price_rub) FILTER (raised), 0)::BIGINT AS flagged_revenue
FROM (SELECT *, NOT valid AS "any" FROM {flagged_offers})
UNPIVOT (raised FOR check_name IN (incomplete, bad_price, unknown_product, too_dear, future_time,
                                   stray_quotes, hostile_text, control_chars, copied, "any"))
GROUP BY data_quality, check_name
