SELECT DISTINCT ON (customer_key, sku)
       customer_key, sku, stats_date, offer_id, current_pressure, candidate_pressure AS optimal_pressure,
       expected_position, expected_impressions, expected_cr1, expected_cr2, expected_orders, expected_profit
FROM grid_scenarios
ORDER BY expected_profit DESC, candidate_pressure
