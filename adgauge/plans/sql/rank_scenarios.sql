SELECT customer_key, sku, stats_date, (row_number() OVER preference)::INTEGER AS place,
       candidate_pressure, expected_profit,
       first_value(expected_profit) OVER preference - expected_profit AS profit_behind
FROM scenario_profits
WINDOW preference AS (PARTITION BY customer_key, sku ORDER BY expected_profit DESC, candidate_pressure)
QUALIFY place <= 5
