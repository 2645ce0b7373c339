SELECT customer_key, sku, stats_date, slot::INTEGER AS slot, candidate_pressure,
       expected_position, expected_impressions, expected_cr1, expected_cr2, expected_orders, expected_profit
FROM daily_scenarios
WHERE is_last_day AND purpose = 'custom'
