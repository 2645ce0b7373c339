WITH cases AS (
    SELECT *, unnest([0.5, 25.0])::DECIMAL(4, 1) AS fixed_cost,
           expected_orders * product_price * (redemption_percent / 100) AS revenue
    FROM (SELECT *, unnest([70, 80, 90, 100]) AS redemption_percent FROM grid_scenarios)
), choices AS (
    SELECT DISTINCT ON (customer_key, sku, redemption_percent, fixed_cost)
           customer_key, sku, redemption_percent, fixed_cost, candidate_pressure,
           revenue - revenue * p / 100 - expected_orders * (goods_cost + fixed_cost) AS profit
    FROM cases
    ORDER BY profit DESC, p
)
SELECT customer_key, sku, redemption_percent, fixed_cost, candidate_pressure AS optimal_pressure,
       profit AS expected_profit, candidate_pressure - o.optimal_pressure AS pressure_shift
FROM choices
JOIN optimal_pressure o USING (customer_key, sku)
