SELECT s.customer_key, s.sku, stats_date, price AS list_price, created_at AS priced_at,
       revenue::DOUBLE / ordered_units AS realized_price,
       CASE WHEN price > 0 THEN realized_price / price END AS price_ratio
FROM selling_days s
ASOF LEFT JOIN observed_prices p
    ON p.customer_key = s.customer_key AND p.sku = s.sku AND (stats_date + 1)::TIMESTAMP > p.created_at
