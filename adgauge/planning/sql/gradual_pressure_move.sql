SELECT DISTINCT ON (customer_key, sku)
       customer_key, sku, s.stats_date, s.current_pressure, p AS next_pressure,
       o.optimal_pressure, s.expected_profit, o.expected_profit - s.expected_profit AS profit_forgone
FROM daily_scenarios s
JOIN optimal_pressure o USING (customer_key, sku)
WHERE purpose = 'nearby'
ORDER BY greatest(0, -p, p - 100), s.expected_profit DESC, p
