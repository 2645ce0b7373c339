WITH totals AS (
    SELECT customer_key, stats_date, count(*) AS sku_count,
           sum(units_ordered * product_price * 0.9) AS revenue,
           sum(units_ordered * product_price * 0.9 * coalesce(advertising_pressure_today, 0) / 100) AS ad_cost,
           sum(units_ordered * (if(known_cost > 0, known_cost, product_price - unit_margin) + 0.5)) AS goods_cost
    FROM extract_sales
    LEFT JOIN extract_advertising USING (customer_key, sku, stats_date)
    LEFT JOIN (SELECT customer_key, sku, max(unit_cost_price) AS known_cost FROM extract_self_cost GROUP BY ALL)
        USING (customer_key, sku)
    GROUP BY ALL
)
SELECT *, revenue - ad_cost - goods_cost AS profit,
       sum(revenue - ad_cost - goods_cost) OVER (PARTITION BY customer_key ORDER BY stats_date) AS running_profit
FROM totals
