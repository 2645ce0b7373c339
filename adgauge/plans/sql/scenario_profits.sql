SELECT customer_key, sku, stats_date, candidate_pressure,
       expected_orders, expected_revenue, ad_cost, unit_cost, expected_profit
FROM grid_scenarios
