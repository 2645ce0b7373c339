SELECT customer_key, sku, stats_date, o.current_pressure, o.optimal_pressure,
       s.expected_profit AS current_profit, o.expected_profit AS optimal_profit,
       optimal_profit - current_profit AS uplift,
       CASE sign(o.optimal_pressure - o.current_pressure) WHEN 1 THEN 'raise' WHEN -1 THEN 'lower' ELSE 'keep' END
           AS advice
FROM optimal_pressure o
JOIN daily_scenarios s USING (customer_key, sku, stats_date)
WHERE purpose = 'actual'
