SELECT customer_key, sku, stats_date,
       (count(*) FILTER (expected_profit > 1e-6))::INTEGER AS profitable_count,
       min(candidate_pressure) FILTER (expected_profit > 1e-6) AS lowest_pressure,
       max(candidate_pressure) FILTER (expected_profit > 1e-6) AS highest_pressure,
       current_pressure, highest_pressure - current_pressure AS headroom
FROM grid_scenarios
GROUP BY customer_key, sku, stats_date, current_pressure
