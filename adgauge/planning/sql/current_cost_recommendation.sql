WITH costed AS (
    SELECT customer_key, sku, stats_date,
           (
               SELECT self_cost
               FROM unit_costs c
               WHERE c.customer_key = o.customer_key AND marketplace_product_id = o.sku
                 AND date_load::DATE <= o.stats_date
               ORDER BY date_load DESC, self_cost DESC
               LIMIT 1
           ) AS current_cost,
           o.optimal_pressure AS first_cost_pressure
    FROM optimal_pressure o
), redone AS (
    SELECT c.*, candidate_pressure AS optimal_pressure,
           expected_revenue - ad_cost
               - expected_orders * (if(current_cost > 0, current_cost, product_price - unit_margin) + 0.5)
               AS expected_profit
    FROM costed c
    JOIN grid_scenarios USING (customer_key, sku)
)
SELECT DISTINCT ON (customer_key, sku) *
FROM redone
ORDER BY expected_profit DESC, optimal_pressure
