SELECT DISTINCT ON (customer_key, sku, stats_date)
       customer_key, sku, stats_date, current_pressure, candidate_pressure AS optimal_pressure,
       expected_orders, expected_profit
FROM daily_scenarios
WHERE purpose = 'grid'
ORDER BY expected_profit DESC, candidate_pressure
