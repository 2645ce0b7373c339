SELECT customer_key, sku, stats_date, candidate_pressure,
       expected_position, expected_impressions, expected_cr1, expected_cr2, expected_orders
FROM grid_scenarios
