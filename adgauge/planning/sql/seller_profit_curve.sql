SELECT c.*,
       row_number() OVER (PARTITION BY customer_key ORDER BY expected_profit DESC, candidate_pressure) = 1
           AS is_best,
       tuned_profit
FROM (
    SELECT customer_key, candidate_pressure, count(*) AS sku_count,
           sum(COLUMNS(['expected_revenue', 'ad_cost', 'expected_profit']))
    FROM scenario_profits
    GROUP BY ALL
) c
JOIN (SELECT customer_key, sum(expected_profit) AS tuned_profit FROM optimal_pressure GROUP BY ALL)
    USING (customer_key)
