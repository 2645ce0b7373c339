WITH combinations AS (
    SELECT *, expected_orders * (price_percent / 100) ** -3 AS orders,
           expected_revenue * (price_percent / 100) ** -2 AS revenue,
           revenue - revenue * p / 100 - orders * unit_cost AS profit
    FROM (SELECT *, unnest(range(80, 121, 5))::INTEGER AS price_percent FROM grid_scenarios)
)
SELECT DISTINCT ON (customer_key, sku)
       customer_key, sku, price_percent, candidate_pressure AS optimal_pressure,
       orders AS expected_orders, profit AS expected_profit
FROM combinations
ORDER BY profit DESC, p, price_percent
